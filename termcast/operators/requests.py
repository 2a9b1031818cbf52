"""Three strategies for joining features to forecast requests: snapshot, latest and fresh.

Each returns one row per request, with the request's own columns unchanged. Missing features stay
null, which models read as 0. Requests may be heavily skewed toward one id or missing ids, so
all joins to them use `skew_aware_join`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.domain import FEATURES, NEXT_TERM, PANEL_KEY, STUDENT_ID_COL, TERM_COL
from termcast.functions.numbers import fill_null
from termcast.functions.terms import parse_term, term_key, term_label
from termcast.operators import history
from termcast.operators.features import (
    build_features,
    history_features,
    with_row_features,
)
from termcast.operators.history import AFTER_TERM, FIRST_TERM_DEFAULTS
from termcast.operators.skew import skew_aware_join
from termcast.sources.schemas import require_columns

# Registered credits come from the request; the other features are looked up.
_STORED_FEATURES = tuple(name for name in FEATURES if name != "tc_dangky")


def _join_to_requests(
    requests: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join a lookup table to the requests. Its non-key columns replace request columns of the same name."""
    require_columns(requests, (STUDENT_ID_COL, "tc_dangky"), "the requests")
    return skew_aware_join(
        requests.drop(*(name for name in lookup.columns if name not in keys)),
        lookup,
        keys,
    )


def filter_snapshot_features(features: DataFrame, terms: Sequence[int]) -> DataFrame:
    """Filter the feature table to the given snapshot terms and select the keys and stored features."""
    return features.filter(F.col(TERM_COL).isin(*terms)).select(
        *PANEL_KEY, *_STORED_FEATURES
    )


def with_snapshot_features(
    requests: DataFrame, features: DataFrame, term: int
) -> DataFrame:
    """Join each student's features from the snapshot term and add `in_snapshot`.

    The study year is incremented and nothing else is recomputed, so the features exclude the snapshot
    term's own results, and a student who missed that term has none. `with_fresh_features` has
    neither limitation.
    """
    return _join_snapshot(
        requests,
        filter_snapshot_features(features, [term]).drop(TERM_COL),
        [STUDENT_ID_COL],
    )


def with_per_request_snapshot_features(
    requests: DataFrame, features: DataFrame, terms: Sequence[int]
) -> DataFrame:
    """Like `with_snapshot_features`, but each request specifies one of `terms` in its `term` column."""
    return _join_snapshot(
        requests, filter_snapshot_features(features, terms), PANEL_KEY
    )


def _join_snapshot(
    requests: DataFrame, snapshot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined = _join_to_requests(
        requests, snapshot.withColumn("in_snapshot", F.lit(True)), keys
    )
    return joined.withColumns(
        {
            "in_snapshot": fill_null("in_snapshot", False),
            "so_nam_hoc": _next_study_year("so_nam_hoc"),
        }
    )


def _next_study_year(study_year_col: str) -> Column:
    return fill_null(study_year_col, 0.0) + 1


def with_latest_features(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Join the features from each student's latest row, regardless of its age, and add its term as `last_term`."""
    latest = history.get_latest_rows(features).select(
        STUDENT_ID_COL, term_label().alias("last_term"), *_STORED_FEATURES
    )
    return _join_to_requests(requests, latest, [STUDENT_ID_COL])


def with_target_term(requests: DataFrame, default_term: str = NEXT_TERM) -> DataFrame:
    """Add the key of the term to forecast: the request's `hoc_ky` if valid, otherwise the default."""
    default = F.lit(parse_term(default_term))
    return requests.withColumn(
        TERM_COL,
        F.coalesce(term_key(), default) if "hoc_ky" in requests.columns else default,
    )


def get_history_as_of(
    targets: DataFrame, panel: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """For each distinct student and term in `targets`, return the features as of the latest strictly earlier term.

    This is an as-of join. `features` are history features for `AFTER_TERM`, valid from one panel row
    until the student's next. If there is no earlier row, they are null and `n_previous` is 0.
    """
    features = {**features, **history.term_count(AFTER_TERM)}
    periods = panel.select(
        *PANEL_KEY,
        F.lead(TERM_COL).over(AFTER_TERM.timeline).alias("_until"),
        *(value.alias(name) for name, value in features.items()),
    ).withColumnsRenamed({STUDENT_ID_COL: "_student", TERM_COL: "_after"})
    in_period = F.expr(
        f"{STUDENT_ID_COL} = _student AND {TERM_COL} > _after AND ({TERM_COL} <= _until OR _until IS NULL)"
    )
    joined = (
        targets.select(*PANEL_KEY)
        .distinct()
        .join(periods.hint("merge"), in_period, "left")
    )
    return joined.select(*PANEL_KEY, *features).fillna({"n_previous": 0})


def with_history(
    requests: DataFrame,
    panel: DataFrame,
    features: Mapping[str, Column],
    default_term: str = NEXT_TERM,
    per_student: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add the target `term` and the given `AFTER_TERM` features as of the start of that term.

    The `per_student` tables must have at most one row per student and are joined in the same shuffle.
    """
    targets = with_target_term(requests, default_term)
    lookup = get_history_as_of(targets, panel, features)
    for table in per_student:
        lookup = lookup.join(table, STUDENT_ID_COL, "left")
    return _join_to_requests(targets, lookup, PANEL_KEY).fillna({"n_previous": 0})


def with_fresh_features(
    requests: DataFrame,
    panel: DataFrame,
    students: DataFrame,
    default_term: str = NEXT_TERM,
    more_history: Mapping[str, Column] | None = None,
    per_student: Sequence[DataFrame] = (),
) -> DataFrame:
    """Compute point-in-time features for each request, as the feature table would for its target `term`.

    All strictly earlier results are used, and new students keep their admission features. Also adds
    `n_previous`, the admission columns, `history.pass_rate_history`, and any `more_history` or `per_student` columns.
    """
    history_cols = {
        **history_features(AFTER_TERM),
        **history.pass_rate_history(AFTER_TERM),
        **(more_history or {}),
    }
    enriched = with_history(
        requests, panel, history_cols, default_term, [students, *per_student]
    )
    return with_row_features(enriched.fillna(FIRST_TERM_DEFAULTS))


def with_fresh_and_snapshot_features(
    requests: DataFrame,
    panel: DataFrame,
    students: DataFrame,
    default_term: str,
    snapshot_term: int,
) -> tuple[DataFrame, list[str]]:
    """Return the requests with fresh and snapshot features, and the snapshot column names in `FEATURES` order."""
    aliases = {name: f"snapshot_{name}" for name in _STORED_FEATURES}
    snapshot = (
        filter_snapshot_features(build_features(panel, students), [snapshot_term])
        .drop(TERM_COL)
        .withColumnsRenamed(aliases)
    )
    enriched = with_fresh_features(
        requests, panel, students, default_term, per_student=[snapshot]
    )
    study_year_col = aliases["so_nam_hoc"]
    return enriched.withColumn(study_year_col, _next_study_year(study_year_col)), [
        aliases.get(name, name) for name in FEATURES
    ]
