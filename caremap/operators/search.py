"""Search, detail, pick-list and referral queries of the facility views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremap.functions.bands import signal_band
from caremap.functions.patterns import FACILITY_FLAGS, REFERRAL_CAPABILITIES, TRUST_SIGNALS
from caremap.operators.enrich import is_valid_name

SEARCH_COLUMNS = ["facility_id", "name", "organization_type", "address_city", "state", "address_country"]


def platform_summary(silver: DataFrame, survey: DataFrame) -> DataFrame:
    """Searchable facilities, surveyed states and district names, and the mean sex ratio."""
    facilities = silver.agg(F.count_if(is_valid_name("name")).alias("total_facilities"))
    districts = survey.agg(
        F.count_distinct("state_ut").alias("states_covered"),
        F.count_distinct("district_name").alias("districts_covered"),
        F.round(F.avg(F.col("females_per_1000_males").cast("decimal(24,6)")), 1).cast("double").alias("avg_sex_ratio"))
    return facilities.crossJoin(districts)


def search_matches(silver: DataFrame, search: str | None = None, state: str | None = None) -> DataFrame:
    """Searchable rows whose name or city contains ``search`` (case-insensitive;
    % and _ act as wildcards) and whose canonical state equals ``state``."""
    rows = silver.filter(is_valid_name("name"))
    if search:
        text = search.replace("\\", "\\\\")  # a backslash is no escape here
        pattern = f"%{text}%"
        rows = rows.filter(F.coalesce(F.col("name").ilike(pattern), F.lit(False))
                           | F.coalesce(F.col("address_city").ilike(pattern), F.lit(False)))
    if state:
        rows = rows.filter(F.col("state_canonical") == state)
    return rows.select("facility_id", "name", "organization_type", "address_city",
                       F.col("address_stateOrRegion").alias("state"), "address_country")


def with_flag(silver: DataFrame, gold: DataFrame, flag: str | None) -> DataFrame:
    """Rows whose unique_id the facility mart marks with ``flag``; unknown flags are ignored."""
    if flag not in FACILITY_FLAGS:
        return silver
    marked = gold.filter(F.col(flag) == F.lit(True)).select("unique_id")
    return silver.join(marked, "unique_id", "left_semi")


def paginate(matches: DataFrame, page: int = 1, size: int = 50) -> DataFrame:
    """One page by name, id and the other columns, each row carrying the totals.

    The page is a top-k with offset (no global sort of all matches); the totals
    are a one-row aggregate joined on.
    """
    page = max(int(page), 1)
    order = [F.col("name").asc_nulls_first(), F.col("facility_id").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in matches.columns if c not in ("name", "facility_id")]
    rows = matches.orderBy(*order).offset((page - 1) * size).limit(size)
    totals = matches.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.lit(page).alias("page"), F.lit(size).alias("page_size"),
        F.ceil(F.col("total") / F.lit(size)).cast("bigint").alias("total_pages"))
    return rows.crossJoin(F.broadcast(totals)).orderBy(*order)


def state_lists(silver: DataFrame, survey: DataFrame, gold: DataFrame) -> DataFrame:
    """Sorted distinct state pick-lists of the facility, district and referral views."""
    fac = (silver.filter(F.col("state_canonical").isNotNull() & (F.col("state_canonical") != ""))
           .select(F.lit("facilities").alias("list"), F.col("state_canonical").alias("state")).distinct())
    dis = (survey.filter(F.col("state_ut").isNotNull())
           .select(F.lit("districts").alias("list"), F.col("state_ut").alias("state")).distinct())
    ref = (gold.filter(F.col("state").isNotNull() & (F.col("state") != ""))
           .select(F.lit("referral").alias("list"), F.col("state")).distinct())
    order = F.when(F.col("list") == "facilities", 0).when(F.col("list") == "districts", 1).otherwise(2)
    return fac.unionByName(dis).unionByName(ref).orderBy(order, F.col("state"))


def district_indicator_rows(survey: DataFrame, state: str | None = None) -> DataFrame:
    rows = survey if state is None else survey.filter(F.col("state_ut") == state)
    return rows.select("district_name", F.col("state_ut").alias("state"), "households_surveyed",
                       "hh_electricity_pct", "hh_improved_water_pct", "hh_improved_sanitation_pct",
                       "birth_registered_pct").orderBy("state", "district_name")


def referral_search(gold: DataFrame, state: str, capability: str, k: int = 20) -> DataFrame:
    """Top referral candidates of a state for one capability, by score then beds."""
    if not state:
        raise ValueError("state is required")
    if capability not in REFERRAL_CAPABILITIES:
        raise ValueError(f"capability must be one of {', '.join(REFERRAL_CAPABILITIES)}")
    score, level = F.col(f"{capability}_score"), F.col(f"{capability}_level")
    return (gold.filter((F.col("state") == state) & level.isin("Strong Evidence", "Partial Evidence"))
            .orderBy(score.desc_nulls_last(), F.col("beds").desc_nulls_last(), F.col("facility_id").asc())
            .limit(k)
            .select("facility_id", F.col("facility_name").alias("name"), "city", "state", "address", "phone",
                    "email", "website", "latitude", "longitude", F.round(score, 2).alias("cap_score"),
                    level.alias("cap_level"), F.round("overall_trust_score", 2).alias("overall_trust_score"),
                    "doctors", "beds", "total_specialties", "total_equipment"))


def trust_signal_bands(gold: DataFrame) -> DataFrame:
    return gold.select("facility_id", "unique_id", *[signal_band(s).alias(f"{s}_band") for s in TRUST_SIGNALS])


def _requested(df: DataFrame, ids: list[int] | DataFrame | None) -> DataFrame:
    """Rows whose facility_id is requested: all ids when None, a list, or a frame of ids."""
    if ids is None:
        return df.filter(F.col("facility_id").isNotNull())
    if isinstance(ids, DataFrame):
        return df.join(ids.select("facility_id").distinct(), "facility_id", "left_semi")
    return df.filter(F.col("facility_id").isin(list(ids)))


def capability_trust(scores: DataFrame, ids: list[int] | DataFrame | None = None) -> DataFrame:
    """A facility's scored capabilities, best first, on a ten-point scale.

    ``data_completeness_score`` is the data-quality component and
    ``digital_footprint_score`` is the capability-evidence component, as the
    detail view names them.
    """
    rows = _requested(scores, ids)
    return (rows.select("facility_id", "capability",
                        F.round(F.col("confidence_score") / 10, 1).alias("trust_score"),
                        F.col("confidence_rating").alias("trust_level"),
                        F.round(F.col("data_quality_score").cast("double"), 2).alias("data_completeness_score"),
                        F.round("capability_evidence_score", 2).alias("digital_footprint_score"),
                        "confidence_score")
            .orderBy("facility_id", F.col("confidence_score").desc(), "capability")
            .drop("confidence_score"))


def trust_signals(silver: DataFrame, gold: DataFrame, ids: list[int] | DataFrame | None = None) -> DataFrame:
    """The mart's trust signals for each requested facility (first mart row by id and values).

    The mart is reduced to its least row per unique_id, and the registry to
    distinct (facility_id, unique_id) pairs, before the join, so recurring ids
    do not multiply rows.
    """
    signals = [F.col(s) for s in TRUST_SIGNALS]
    mart = (gold.filter(F.col("unique_id").isNotNull()).groupBy("unique_id")
            .agg(F.min(F.struct(F.col("facility_id").alias("_mid"), *signals)).alias("_g")))
    wanted = _requested(silver, ids).filter(F.col("unique_id").isNotNull()).select("facility_id", "unique_id").distinct()
    best = wanted.join(mart, "unique_id", "inner").groupBy("facility_id").agg(F.min("_g").alias("_g"))
    return best.select("facility_id", *[F.round(F.col(f"_g.{s}"), 1).alias(s) for s in TRUST_SIGNALS])


def facility_detail(silver: DataFrame, scores: DataFrame, gold: DataFrame,
                    ids: list[int] | DataFrame | None = None) -> DataFrame:
    """One record per requested facility with its capability trust list and trust signals nested.

    The record comes from the cleaned row that sorts first by unique_id, then
    name.  ``trust_scores`` lists the facility's capability trust rows best
    first (empty when it has none); ``gold_trust_signals`` is NULL when the
    mart has no row for it.
    """
    fields = ["name", "description", "organization_type", "capability", "specialties", "equipment", "procedure",
              "source_types", "source_ids", "address_city", "address_stateOrRegion", "address_country",
              "latitude", "longitude"]
    base = (_requested(silver, ids).groupBy("facility_id")
            .agg(F.min(F.struct("unique_id", *fields)).alias("_r")))
    entry = F.struct((-F.col("confidence_score")).alias("_o"), F.col("capability"),
                     F.round(F.col("confidence_score") / 10, 1).alias("trust_score"),
                     F.col("confidence_rating").alias("trust_level"),
                     F.round(F.col("data_quality_score").cast("double"), 2).alias("data_completeness_score"),
                     F.round("capability_evidence_score", 2).alias("digital_footprint_score"))
    lists = (_requested(scores, ids).select("facility_id", entry.alias("_t"))
             .groupBy("facility_id").agg(F.sort_array(F.collect_list("_t")).alias("_ts")))
    sig = trust_signals(silver, gold, ids).select(
        "facility_id", F.struct(*[F.col(s) for s in TRUST_SIGNALS]).alias("_sig"))
    out = base.join(lists, "facility_id", "left").join(sig, "facility_id", "left")
    items = F.transform(F.coalesce(F.col("_ts"), F.array().cast(lists.schema["_ts"].dataType)),
                        lambda t: F.struct(*[t[c].alias(c) for c in
                                             ["capability", "trust_score", "trust_level", "data_completeness_score",
                                              "digital_footprint_score"]]))
    return out.select(
        "facility_id", *[F.col(f"_r.{c}").alias(c) for c in fields[:10]],
        F.col("_r.address_stateOrRegion").alias("state"), F.col("_r.address_country").alias("address_country"),
        F.col("_r.latitude").cast("string").alias("latitude"), F.col("_r.longitude").cast("string").alias("longitude"),
        items.alias("trust_scores"), F.col("_sig").alias("gold_trust_signals"))
