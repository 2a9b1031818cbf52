-- Each admitted student's indicator vectors.
SELECT ma_so_sv, ptxt_vector, tohop_vector FROM code_vectors_of_current_admission
