import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from termcast.llm import jobs
from termcast.llm.components import connected_components
from termcast.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    build_hamming_edges,
)
from termcast.sources.scratch import create_small_df
from tests.compare import collect_rows
from tests.llm.corpus import make_documents_df, generate_text, read_rows, split_words


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[a] | component_by_node[b], merged
                )
            )
    return set(component_by_node.values())


def find_pairs_within_radius(fingerprints, radius: int):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_job_matches_brute_force_pairwise_comparison(spark, odd_corpus):
    rows = [
        (doc_id, reference_simhash(text)) for doc_id, text, *_ in read_rows(odd_corpus)
    ]
    fingerprints = {value for _, value in rows}
    component_ids = {}
    for component in reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    ):
        doc_ids = [
            doc_id
            for doc_id, value in rows
            if value in component and doc_id is not None
        ]
        component_ids.update(dict.fromkeys(component, min(doc_ids, default=None)))
    actual = collect_rows(
        jobs.simhash_dedup(spark, odd_corpus), "doc_id", "fingerprint", "component_id"
    )
    assert Counter(actual) == Counter(
        (doc_id, f"{value:016x}", component_ids[value]) for doc_id, value in rows
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    fixed_mask = 0
    while (
        len(free_bits := [bit for bit in range(64) if not fixed_mask >> bit & 1])
        > radius
    ):
        masks = covering_masks(radius, fixed_mask)
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        for bits in combinations(free_bits, radius):
            diff_mask = sum(1 << bit for bit in bits)
            assert any(mask & diff_mask == 0 for mask in masks)
        fixed_mask = masks[-1]


def test_oversized_buckets_preserve_connectivity(spark):
    rng = random.Random(3)
    variable_bits = [*rng.sample(range(63), 29), 63]
    fingerprints = {
        sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(2, 5))) - 2**63
        for _ in range(700)
    }
    edges = collect_rows(
        build_hamming_edges(
            create_small_df(spark, zip(fingerprints), "fingerprint long"),
            radius=2,
            bucket_size=4,
        )
    )
    expected = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    assert reference_connected_components(fingerprints, edges) == expected and 1 < len(
        expected
    ) < len(fingerprints)


def test_connected_components_of_chain_star_and_pairs(spark):
    edges = [
        *((node, node + 1) for node in range(150)),
        *((1000, node) for node in range(1001, 1300)),
    ]
    edges += [(2000, 2001), (2001, 2000), (2002, 2003)]
    actual = collect_rows(
        connected_components(create_small_df(spark, edges, "a long, b long"))
    )
    nodes = {node for edge in edges for node in edge}
    assert (
        len(actual) == len(nodes) and len({component for _, component in actual}) == 4
    )
    assert reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, edges)


def test_dedup_keeps_one_row_per_component(spark):
    text = generate_text(5, 20_000)
    rows = [
        (4, text),
        (2, f"{text} more"),
        (None, text.replace(" ", "\n")),
        (7, generate_text(6, 50)),
        (8, None),
        (9, ""),
    ]
    docs_df = make_documents_df(spark, [*rows, *rows])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_rows(
        deduped_df, "doc_id", "kept"
    ) == [(2, "mine"), (7, "mine"), (8, "mine")]
