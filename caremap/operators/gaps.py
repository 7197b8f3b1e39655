"""Supply and demand: where trusted facility supply falls short of survey need.

Supply is trust-weighted facility counts per state; demand comes from four
household coverage indicators of the district survey.  Means of survey
percentages and of trust weights are taken in exact decimal arithmetic, so
rounded results do not depend on how rows are partitioned or summed.

Every aggregate here groups by a state key; partial aggregation combines rows
map-side, so a state holding a large share of the registry never lands whole
in one task.  The two sides of the gap join are one row per state spelling
(a few dozen rows), so the join itself is tiny whatever the registry size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremap.functions.bands import coverage_band, gap_band
from caremap.functions.geo import in_box
from caremap.functions.states import state_key
from caremap.functions.trust import trust_weight, trust_weight_decimal

COVERAGE = [("hh_electricity_pct", "avg_electricity"), ("hh_improved_water_pct", "avg_water"),
            ("hh_improved_sanitation_pct", "avg_sanitation"), ("birth_registered_pct", "avg_birth_reg")]

GAP_COLUMNS = ["state", "facility_count", "avg_trust_weight", "source_type_variants", "demand_index",
               "district_count", "avg_electricity", "avg_water", "avg_sanitation", "avg_birth_reg",
               "supply_score", "gap_score", "confidence"]


def _exact_avg(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(col.cast("decimal(24,6)"))


def scored_rows(silver: DataFrame, scores: DataFrame, capability: str) -> DataFrame:
    """Cleaned rows joined to the score rows of one capability on a non-NULL id.

    Every joined row counts, so an id on n cleaned rows with m score rows
    gives n x m rows, whatever the rating.
    """
    picked = scores.filter((F.col("capability") == capability) & F.col("facility_id").isNotNull()).select("facility_id")
    return silver.filter(F.col("facility_id").isNotNull()).join(picked, "facility_id", "inner")


def counted_rows(silver: DataFrame, scores: DataFrame, capability: str) -> DataFrame:
    """The rows of ``scored_rows``, each cleaned row once, with ``copies`` for how often it occurs there."""
    picked = (scores.filter((F.col("capability") == capability) & F.col("facility_id").isNotNull())
              .groupBy("facility_id").agg(F.count(F.lit(1)).alias("copies")))
    return silver.filter(F.col("facility_id").isNotNull()).join(picked, "facility_id", "inner")


def state_supply(silver: DataFrame) -> DataFrame:
    """Per non-empty canonical state spelling: rows, mean trust weight and source variants.

    A row counts ``copies`` times if ``silver`` has that column.
    """
    rows = silver.filter(F.col("state_canonical").isNotNull() & (F.col("state_canonical") != ""))
    count, weight = F.count(F.lit(1)), trust_weight_decimal("source_types")
    total, mean = F.sum(weight), F.avg(weight)
    if "copies" in silver.columns:
        count = F.sum("copies")
        # A narrow decimal keeps later divisions exact (a 38-digit sum would lose scale).
        total = F.sum((weight * F.col("copies")).cast("decimal(18,6)"))
        mean = total / count
    return rows.groupBy(state_key("state_canonical").alias("key"), F.col("state_canonical").alias("supply_state")).agg(
        count.alias("facility_count"), mean.alias("mean_weight"), total.alias("weight_sum"),
        F.count_distinct("source_types").alias("source_type_variants"))


def _demand_index(means: list[Column]) -> Column:
    terms = [F.lit(100) - F.coalesce(m, F.lit(50)) for m in means]
    return F.round(sum(terms[1:], terms[0]) / F.lit(len(terms)), 1).cast("double")


def state_demand(survey: DataFrame, key_col: str = "state_ut") -> DataFrame:
    """Per survey state spelling: districts, coverage means (1 place) and the demand index.

    ``demand_index`` is the mean of ``100 - coalesce(unrounded mean, 50)`` over
    the four coverage indicators, to 1 place.
    """
    grouped = survey.groupBy(state_key(key_col).alias("key"), F.col(key_col).alias("demand_state")).agg(
        F.count_distinct("district_name").alias("district_count"),
        *[_exact_avg(src).alias(f"_m_{out}") for src, out in COVERAGE])
    return grouped.select(
        "key", "demand_state", "district_count",
        *[F.round(F.col(f"_m_{out}"), 1).cast("double").alias(out) for _, out in COVERAGE],
        _demand_index([F.col(f"_m_{out}") for _, out in COVERAGE]).alias("demand_index"))


def confidence_label(variants: Column) -> Column:
    """3 or more source variants: high; 1 or 2: medium; otherwise low."""
    return F.when(variants >= 3, "high").when(variants >= 1, "medium").otherwise("low")


def state_gaps(silver: DataFrame, survey: DataFrame) -> DataFrame:
    """Need against trusted supply per state, largest gap first.

    Full outer join of demand and supply on the normalised state key; each
    spelling on one side pairs with every spelling on the other.  Supply is
    count x mean weight / 10 (0 when absent); the gap is
    coalesce(demand, 50) / max(supply, 0.1).  Missing supply figures become 0;
    survey figures stay NULL.
    """
    supply = state_supply(silver)
    demand = state_demand(survey)
    joined = demand.join(supply, "key", "full_outer")
    # count x mean weight is the exact sum of the weights, so supply is taken from the sum.
    supply_dec = F.coalesce(F.col("weight_sum") / F.lit(10), F.lit(0))
    gap = F.coalesce(F.col("demand_index"), F.lit(50.0)).cast("decimal(10,1)") / F.greatest(supply_dec, F.lit(Decimal("0.1")))
    zero = F.lit(0).cast("bigint")
    out = joined.select(
        F.coalesce("demand_state", "supply_state").alias("state"),
        F.coalesce(F.col("facility_count"), zero).alias("facility_count"),
        F.coalesce(F.round(F.col("mean_weight"), 3).cast("double"), F.lit(0.0)).alias("avg_trust_weight"),
        F.coalesce(F.col("source_type_variants"), zero).alias("source_type_variants"),
        "demand_index", "district_count", *[out for _, out in COVERAGE],
        F.round(supply_dec, 2).cast("double").alias("supply_score"),
        F.round(gap, 2).cast("double").alias("gap_score"),
        confidence_label(F.coalesce(F.col("source_type_variants"), zero)).alias("confidence"))
    return out.orderBy(F.col("gap_score").desc_nulls_last(), F.col("state").asc_nulls_first())


def state_capability_gaps(silver: DataFrame, scores: DataFrame, survey: DataFrame) -> DataFrame:
    """Need against credible supply per state and capability.

    Credible supply counts cleaned rows whose facility has a strong or
    partial evidence score for the capability; a facility id with m such
    score rows weighs each of its cleaned rows m times, as a join would, but
    the score rows are first reduced to (id, capability, m) so no row product
    is built.  Supply, gap and confidence follow ``state_gaps`` per
    capability; states without credible supply for a capability have no row.
    """
    credible = (scores.filter(F.col("facility_id").isNotNull()
                              & F.col("confidence_rating").isin("Strong Evidence", "Partial Evidence"))
                .groupBy("facility_id", "capability").agg(F.count(F.lit(1)).alias("m")))
    rows = (silver.filter(F.col("facility_id").isNotNull() & F.col("state_canonical").isNotNull()
                          & (F.col("state_canonical") != ""))
            .select("facility_id", "state_canonical", "source_types")
            .join(credible, "facility_id", "inner"))
    m = F.col("m")
    supply = rows.groupBy(state_key("state_canonical").alias("key"), F.col("state_canonical").alias("supply_state"),
                          "capability").agg(
        F.sum(m).alias("facility_count"),
        # A narrow decimal keeps the later division by 10 exact (a 38-digit sum would lose scale).
        F.sum((trust_weight_decimal("source_types") * m).cast("decimal(18,6)")).alias("weight_sum"),
        F.count_distinct("source_types").alias("source_type_variants"))
    demand = state_demand(survey)
    joined = supply.join(demand, "key", "left").withColumn(
        "mean_weight", F.col("weight_sum") / F.col("facility_count"))
    supply_dec = F.col("weight_sum") / F.lit(10)
    gap = F.coalesce(F.col("demand_index"), F.lit(50.0)).cast("decimal(10,1)") / F.greatest(
        supply_dec, F.lit(Decimal("0.1")))
    return joined.select(
        F.coalesce("demand_state", "supply_state").alias("state"), "capability", "facility_count",
        F.round(F.col("mean_weight"), 3).cast("double").alias("avg_trust_weight"), "source_type_variants",
        "demand_index", F.round(supply_dec, 2).cast("double").alias("supply_score"),
        F.round(gap, 2).cast("double").alias("gap_score"),
        confidence_label(F.col("source_type_variants")).alias("confidence")
    ).orderBy(F.col("capability"), F.col("gap_score").desc_nulls_last(), F.col("state").asc_nulls_first())


def high_confidence(gaps: DataFrame) -> DataFrame:
    return gaps.filter(F.col("confidence") == "high").orderBy(
        F.col("gap_score").desc_nulls_last(), F.col("state").asc_nulls_first())


def state_gaps_from_context(context: DataFrame, survey: DataFrame, zero_fill: bool = True) -> DataFrame:
    """State gaps from the district mart's stored district figures.

    Context districts (non-empty state) are left-joined to the survey on
    normalised district and state, then grouped by the context's state text.
    The gap is the mean stored district gap; confidence is derived from mean
    trust.  With ``zero_fill`` the NULL supply and gap figures become 0 after
    sorting, as the gap view shows them.
    """
    ctx = context.filter(F.col("state").isNotNull() & (F.col("state") != "")).alias("c")
    sv = survey.alias("s")
    cond = (state_key(F.col("c.district")) == state_key(F.col("s.district_name"))) & \
           (state_key(F.col("c.state")) == state_key(F.col("s.state_ut")))
    joined = ctx.join(sv, cond, "left")
    trust10 = F.col("c.avg_trust_score").cast("decimal(24,6)") / F.lit(10)
    cgc = F.col("s.care_gap_classification")
    grouped = joined.groupBy(F.col("c.state").alias("state")).agg(
        F.sum("c.facility_count_total").alias("facility_count"),
        F.avg(trust10).alias("_trust"),
        F.avg(F.col("c.avg_trust_score").cast("decimal(24,6)")).alias("_trust_raw"),
        F.count_distinct(F.col("c.district")).alias("district_count"),
        *[_exact_avg(F.col(f"s.{src}")).alias(f"_m_{out}") for src, out in COVERAGE],
        F.avg(F.col("c.demand_supply_gap_score").cast("decimal(24,6)")).alias("_gap"),
        F.min(F.when(cgc.isNotNull(), F.struct(F.col("c.district").alias("d"), cgc.alias("v")))).getField("v")
        .alias("care_gap_classification"))
    variants = (F.when(F.col("_trust_raw") >= 7, 3).when(F.col("_trust_raw") >= 4, 2).otherwise(1)).cast("int")
    out = grouped.select(
        "state", "facility_count",
        F.round(F.col("_trust"), 3).cast("double").alias("avg_trust_weight"),
        "district_count",
        *[F.round(F.col(f"_m_{out}"), 1).cast("double").alias(out) for _, out in COVERAGE],
        _demand_index([F.col(f"_m_{out}") for _, out in COVERAGE]).alias("demand_index"),
        # Narrow factors keep the product's scale (a wider product would be rounded before the final rounding).
        F.round(F.col("facility_count").cast("decimal(18,0)") * F.col("_trust").cast("decimal(16,13)") / F.lit(10), 2)
        .cast("double").alias("supply_score"),
        F.round(F.col("_gap"), 2).cast("double").alias("gap_score"),
        "care_gap_classification",
        variants.alias("source_type_variants"),
        F.when(variants == 3, "high").otherwise("medium").alias("confidence"))
    ordered = out.orderBy(F.col("gap_score").desc_nulls_last(), F.col("state").asc_nulls_first())
    if not zero_fill:
        return ordered
    filled = ordered.select(
        "state", F.coalesce("facility_count", F.lit(0).cast("bigint")).alias("facility_count"),
        F.coalesce("avg_trust_weight", F.lit(0.0)).alias("avg_trust_weight"), "district_count",
        *[out for _, out in COVERAGE], "demand_index",
        F.coalesce("supply_score", F.lit(0.0)).alias("supply_score"),
        F.coalesce("gap_score", F.lit(0.0)).alias("gap_score"),
        "care_gap_classification", "source_type_variants", "confidence",
        F.col("gap_score").isNull().alias("_gap_null"), F.col("gap_score").alias("_gap_sort"))
    return filled.orderBy(F.col("_gap_sort").desc_nulls_last(), F.col("state").asc_nulls_first()).drop(
        "_gap_null", "_gap_sort")


def gap_kpis(gaps: DataFrame) -> DataFrame:
    """Severe-gap, high-need and facility-less state counts and the mean gap (1 place)."""
    return gaps.agg(
        F.count_if(F.col("gap_score") > 50).alias("severe_gap_states"),
        F.count_if(F.coalesce(F.col("demand_index"), F.lit(0.0)) > 60).alias("high_demand_states"),
        F.count_if(F.col("facility_count") == 0).alias("no_facility_states"),
        F.round(_exact_avg("gap_score"), 1).cast("double").alias("avg_gap"))


def gap_bands(gaps: DataFrame) -> DataFrame:
    return gaps.select("state", "gap_score", gap_band("gap_score").alias("band"))


def heatmap_points(silver: DataFrame) -> DataFrame:
    """In-box cleaned points with trust weight, own capability text and canonical state."""
    return silver.filter(in_box("latitude", "longitude")).select(
        "facility_id", "latitude", "longitude", trust_weight("source_types").alias("trust_weight"),
        "capability", F.col("state_canonical").alias("state"))


def density_grid(points: DataFrame, cell_degrees: float = 0.5) -> DataFrame:
    """Points and summed trust weight per grid cell (lower-corner coordinates)."""
    cell = F.lit(float(cell_degrees))
    return (points.groupBy((F.floor(F.col("latitude") / cell) * cell).alias("cell_lat"),
                           (F.floor(F.col("longitude") / cell) * cell).alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("points"),
                 F.sum(F.col("trust_weight").cast("decimal(12,6)")).cast("double").alias("weight")))


def coverage_bands(survey: DataFrame) -> DataFrame:
    names = ["electricity_band", "water_band", "sanitation_band", "birth_reg_band"]
    return survey.select("district_name", "state_ut",
                         *[coverage_band(src).alias(n) for (src, _), n in zip(COVERAGE, names)])


def boundary_key(name: str | Column) -> Column:
    """Lower-cased state name with everything but a-z and 0-9 removed."""
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(F.lower(c), "[^a-z0-9]", "")


def join_boundaries(features: DataFrame, gaps: DataFrame, feature_state: str = "state_name") -> DataFrame:
    """Attach each boundary feature to the gap row of its punctuation-free state key.

    When several gap rows share a key, the one with the lowest gap wins;
    unmatched features get a NULL gap, 'low' confidence
    and no facilities.  Gap rows are reduced per key by an aggregate before the
    join, so every feature is kept exactly once.
    """
    rest = [c for c in gaps.columns if c not in ("state", "gap_score")]
    per_key = (gaps.withColumn("_k", boundary_key("state"))
               .groupBy("_k")
               .agg(F.min(F.struct(F.coalesce(F.col("gap_score"), F.lit(float("inf"))).alias("g"),
                                   F.col("state"),
                                   *[F.col(c) for c in rest], F.col("gap_score"))).alias("r")))
    feats = features.withColumn("_k", boundary_key(feature_state))
    joined = feats.join(per_key, "_k", "left")
    return joined.select(
        *[F.col(c) for c in features.columns],
        F.col("r.state").alias("gap_state"), F.col("r.gap_score").alias("gap_score"),
        F.coalesce(F.col("r.confidence"), F.lit("low")).alias("confidence"),
        F.coalesce(F.col("r.facility_count"), F.lit(0).cast("bigint")).alias("facility_count"),
        gap_band(F.col("r.gap_score")).alias("band"))
