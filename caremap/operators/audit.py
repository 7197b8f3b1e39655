"""Data-quality audit of the raw registry.

The audit reads the registry as stored, before any cleaning, so that it sees
the defects the cleaning job would hide.  All problem predicates are defined
once here and shared by the lists, the counts and the review queue, and every
report is a single scan with conditional aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremap.functions.bands import heavy_band
from caremap.functions.geo import in_box
from caremap.functions.numbers import parse_decimal
from caremap.functions.patterns import PROFILE_FIELDS
from caremap.functions.text import has_nul, is_blank, is_empty, item_count_empty_zero, trim_spaces

REVIEW_FIELDS = ["name", "capability", "specialties", "equipment", "source_types", "latitude",
                 "longitude", "address_city", "address_stateOrRegion"]


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def null_byte_problem() -> Column:
    """NUL in the name or the description."""
    return has_nul("name") | has_nul("description")


def geo_problem() -> Column:
    """A city is named, yet a coordinate is missing or both are zero."""
    lat, lon = trim_spaces(_text("latitude")), trim_spaces(_text("longitude"))
    city_named = F.col("address_city").isNotNull() & (trim_spaces("address_city") != "")
    missing = lat.isNull() | (lat == "") | lon.isNull() | (lon == "")
    zero = lat.isin("0", "0.0") & lon.isin("0", "0.0")
    return F.coalesce(city_named & (missing | zero), F.lit(False))


def source_mismatch_problem() -> Column:
    """Different item counts in source_types and source_ids (empty counts 0)."""
    return item_count_empty_zero("source_types") != item_count_empty_zero("source_ids")


def unsupported_claim_problem() -> Column:
    """A capability is claimed while equipment and specialties are both empty."""
    return ~is_empty("capability") & is_empty("equipment") & is_empty("specialties")


def unsourced_claim_problem() -> Column:
    """A capability is claimed while source_types is empty."""
    return ~is_empty("capability") & is_empty("source_types")


PROBLEMS = {
    "nullbyte": null_byte_problem,
    "geo": geo_problem,
    "sourcemismatch": source_mismatch_problem,
    "contradiction": unsupported_claim_problem,
    "suspicious": unsourced_claim_problem,
}


def heavy_score() -> Column:
    """2 for each of the five serious problems."""
    return sum((F.when(p(), 2).otherwise(0) for p in PROBLEMS.values()), F.lit(0)).cast("int")


def issue_score() -> Column:
    """heavy_score plus 1 for each empty review field."""
    empties = sum((F.when(is_empty(_text(c)), 1).otherwise(0) for c in REVIEW_FIELDS), F.lit(0))
    return (heavy_score() + empties).cast("int")


def _top_rows(df: DataFrame, predicate: Column, columns: list[Column], k: int) -> DataFrame:
    """Rows meeting the predicate, ordered by name then id (NULLs first), then
    the remaining columns, first k.  Spark plans this as a top-k per partition
    followed by one small merge."""
    out = df.filter(predicate).select(*columns)
    order = [F.col("name").asc_nulls_first(), F.col("facility_id").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in out.columns if c not in ("name", "facility_id")]
    return out.orderBy(*order).limit(k)


def null_byte_rows(raw: DataFrame, k: int = 200) -> DataFrame:
    return _top_rows(raw, null_byte_problem(),
                     [F.col("facility_id"), F.col("name"), F.col("description"),
                      F.col("address_stateOrRegion").alias("state")], k)


def geo_contradictions(raw: DataFrame, k: int = 200) -> DataFrame:
    return _top_rows(raw, geo_problem(),
                     [F.col("facility_id"), F.col("name"), F.col("address_city"),
                      F.col("address_stateOrRegion").alias("state")], k)


def source_mismatches(raw: DataFrame, k: int = 200) -> DataFrame:
    return _top_rows(raw, source_mismatch_problem(),
                     [F.col("facility_id"), F.col("name"), F.col("source_types"), F.col("source_ids")], k)


def unsupported_claims(raw: DataFrame, k: int = 200) -> DataFrame:
    return _top_rows(raw, unsupported_claim_problem(),
                     [F.col("facility_id"), F.col("name"), F.col("capability"),
                      F.col("address_stateOrRegion").alias("state")], k)


def unsourced_claims(raw: DataFrame, k: int = 200) -> DataFrame:
    return _top_rows(raw, unsourced_claim_problem(),
                     [F.col("facility_id"), F.col("name"), F.col("capability"),
                      F.col("address_stateOrRegion").alias("state")], k)


def duplicate_ids(raw: DataFrame, k: int = 200) -> DataFrame:
    """Non-NULL facility ids on two or more rows, most repeated first.

    Grouping aggregates map-side first, so a hot id costs one partial row per
    input partition rather than one task holding all its rows.
    """
    return (raw.filter(F.col("facility_id").isNotNull())
            .groupBy("facility_id")
            .agg(F.count(F.lit(1)).alias("dup_count"), F.max("name").alias("sample_name"))
            .filter(F.col("dup_count") > 1)
            .orderBy(F.col("dup_count").desc(), F.col("facility_id").asc())
            .limit(k))


def issue_counts(raw: DataFrame, also: dict[str, Column] | None = None) -> DataFrame:
    """Uncapped problem counts, in two aggregation levels and no join.

    The first level groups by facility_id, counting rows and rows with each
    problem; the second level sums those, treating a group of two or more rows
    with a non-NULL id as a duplicated id.  ``also`` names further conditions
    whose rows are counted in the same scan.
    """
    also = also or {}
    flags = {name: p() for name, p in PROBLEMS.items()}
    any_problem = F.lit(False)
    for p in flags.values():
        any_problem = any_problem | p
    per_id = raw.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(p).alias(f"{name}_n") for name, p in flags.items()],
        F.count_if(any_problem).alias("any_n"),
        *[F.count_if(c).alias(name) for name, c in also.items()],
    )
    dup = F.col("facility_id").isNotNull() & (F.col("n") > 1)
    zero = F.lit(0).cast("bigint")
    return per_id.agg(
        F.count_if(dup).alias("duplicate_id_count"),
        F.coalesce(F.sum(F.when(dup, F.col("n"))), zero).alias("duplicate_row_count"),
        *[F.coalesce(F.sum(f"{name}_n"), zero).alias(f"{name}_count") for name in flags],
        F.coalesce(F.sum(F.when(dup, F.col("n")).otherwise(F.col("any_n"))), zero).alias("total_issue_count"),
        *[F.coalesce(F.sum(name), zero).alias(name) for name in also],
    )


def flagged_count(raw: DataFrame) -> DataFrame:
    """Rows with at least one serious problem; a duplicated id alone does not count."""
    return raw.agg(F.count_if(heavy_score() > 0).alias("flagged_count"))


def review_queue(raw: DataFrame, k: int = 50) -> DataFrame:
    """Rows most in need of review: serious problems first, then missing fields."""
    scored = raw.select("facility_id", "name", "address_city",
                        F.col("address_stateOrRegion").alias("state"), "capability", "source_types",
                        "source_ids", heavy_score().alias("heavy_score"), issue_score().alias("issue_score"))
    order = [F.col("heavy_score").desc(), F.col("issue_score").desc(), F.col("name").asc_nulls_first(),
             F.col("facility_id").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in ("address_city", "state", "capability", "source_types", "source_ids")]
    return scored.orderBy(*order).limit(k)


def review_band_counts(raw: DataFrame) -> DataFrame:
    """Rows per review band (red, amber, green)."""
    order = F.when(F.col("band") == "red", 0).when(F.col("band") == "amber", 1).otherwise(2)
    return (raw.select(heavy_band(heavy_score()).alias("band"))
            .groupBy("band").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(order))


def is_filled(key: str) -> Column:
    """A profiled field has a value: not NULL and, unless it is the id, not empty."""
    return F.col(key).isNotNull() if key == "facility_id" else ~is_empty(F.col(key).cast("string"))


def field_profile(raw: DataFrame, fields: list[tuple[str, str, bool]] = PROFILE_FIELDS) -> DataFrame:
    """Fill rate of each profiled field, lowest first: one aggregate, then unpivot."""
    counts = raw.agg(F.count(F.lit(1)).alias("total"),
                     *[F.count_if(is_filled(key)).alias(f"f{i}") for i, (key, _, _) in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(key).alias("key"), F.lit(label).alias("label"),
                              F.lit(critical).alias("critical"), F.col(f"f{i}").alias("filled"))
                     for i, (key, label, critical) in enumerate(fields)])
    total = F.col("total")
    return (counts.select(F.explode(rows).alias("r"), total)
            .select("r.key", "r.label", "r.critical", "r.filled",
                    F.when(total == 0, F.lit(0.0)).otherwise(F.col("r.filled") / total).alias("fill_rate"),
                    total.alias("total"))
            .orderBy("fill_rate", "key"))


def sparse_fields(profile: DataFrame, threshold: float = 0.5) -> DataFrame:
    return profile.filter(F.col("fill_rate") < threshold).orderBy("fill_rate", "key")


def quality_metrics(raw: DataFrame) -> DataFrame:
    st = F.col("source_types")
    return raw.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(in_box(parse_decimal("latitude"), parse_decimal("longitude"))).alias("valid_gps"),
        F.count_if(~is_blank("organization_type")).alias("has_org_type"),
        F.count_if(~is_blank("capability")).alias("has_capability"),
        F.count_if(~is_blank("address_city")).alias("has_city"),
        F.count_if(~is_blank("address_stateOrRegion")).alias("has_state"),
        F.count_if(~is_blank(st) & (F.instr(st, ",") > 0)).alias("multi_source"),
    )


def readiness_kpis(raw: DataFrame, fields: list[tuple[str, str, bool]] = PROFILE_FIELDS) -> DataFrame:
    """Mean completeness as a whole percentage, issue totals, flagged rows and duplicated ids.

    Completeness is computed exactly in integers: the mean of the field fill
    rates is sum(filled) / (fields x rows), rounded half up.  All figures come
    from one scan.
    """
    filled = {f"filled_{i}": is_filled(key) for i, (key, _, _) in enumerate(fields)}
    counts = issue_counts(raw, {"rows": F.lit(True), "flagged": heavy_score() > 0, **filled})
    percent = F.expr(f"(({' + '.join(filled)}) * 200 + rows * {len(fields)}) div (rows * {2 * len(fields)})")
    return counts.select(F.when(F.col("rows") > 0, percent.cast("int")).alias("completeness_pct"),
                         F.col("total_issue_count").alias("total_issues"), "flagged",
                         F.col("duplicate_id_count").alias("duplicate_ids"))


def ranked_alerts(alerts: DataFrame, k: int = 200) -> DataFrame:
    """Alerts by severity (HIGH, MEDIUM, then the rest, case-sensitive), newest first."""
    rank = F.when(F.col("severity") == "HIGH", 0).when(F.col("severity") == "MEDIUM", 1).otherwise(2)
    return (alerts.select("facility_id", "facility_name", "alert_type", "severity", "description",
                          "detected_date", rank.alias("_rank"))
            .orderBy(F.col("_rank"), F.col("detected_date").desc_nulls_last(),
                     F.col("facility_id").asc_nulls_last(), F.col("facility_name").asc_nulls_first(),
                     F.col("alert_type").asc_nulls_first(), F.col("severity").asc_nulls_first(),
                     F.col("description").asc_nulls_first())
            .limit(k)
            .select("facility_id", "facility_name", "alert_type", "severity", "description",
                    F.date_format("detected_date", "yyyy-MM-dd").alias("detected_date")))
