"""Capability scoring: a 100-point confidence score per facility and claimed capability.

The plan has no Python evaluation: terms are matched by an equi-join on groups
of characters, and every score is a built-in expression.  Choosing one pair per facility and
capability, and the survey row behind it, uses aggregates over ordered
structs instead of windows, so a hot key (such as all records without an id)
is combined map-side rather than sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremap.functions.numbers import parse_decimal, saturate, zero_if_missing
from caremap.functions.patterns import IMAGING_NAME, IMAGING_PATTERN
from caremap.functions.states import state_key
from caremap.functions.text import item_count_blank_zero

PAIR_COLUMNS = ["facility_id", "unique_id", "name", "address_line1", "address_line2", "address_line3",
                "address_city", "address_stateOrRegion", "address_zipOrPostcode", "address_country",
                "address_countryCode"]
DETAIL_COLUMNS = ["description", "specialties", "equipment", "procedure", "capacity", "numberDoctors",
                  "number_of_facts_about_the_organization", "affiliated_staff_presence", "custom_logo_presence",
                  "distinct_social_media_presence_count", "engagement_metrics_n_followers", "phone_numbers",
                  "email", "websites"]
REGIONAL = ["women_literate_pct", "diarrhoea_care_pct", "institutional_birth_pct", "early_anc_visit_pct"]
SCORE_COLUMNS = ["facility_id", "capability", "confidence_score", "confidence_rating", "data_quality_score",
                 "capability_evidence_score", "organizational_capacity_score", "regional_health_score",
                 "digital_presence_score"]
#: Detail columns that a registry may lack.
OPTIONAL_COLUMNS = {c: "string" for c in DETAIL_COLUMNS} | {
    "affiliated_staff_presence": "boolean", "custom_logo_presence": "boolean",
    "distinct_social_media_presence_count": "double", "engagement_metrics_n_followers": "double"}
#: Evidence ratings, weakest first.
RATINGS = ["No Evidence", "Weak Evidence", "Partial Evidence", "Strong Evidence"]
#: Terms are looked up by their first characters, at most this many.
GRAM = 3


def normalised_term(term: str | Column) -> Column:
    """Term without quotes, trimmed; imaging terms merged; '' becomes NULL."""
    t = F.col(term) if isinstance(term, str) else term
    stripped = F.trim(F.translate(t, "'\"", ""))
    return F.nullif(F.when(stripped.rlike(IMAGING_PATTERN), F.lit(IMAGING_NAME)).otherwise(stripped), F.lit(""))


def capability_matches(raw: DataFrame, vocab: DataFrame, country: str = "India") -> DataFrame:
    """One row per record in ``country`` and vocabulary row found in its capability text.

    The lower-cased term, quotes and spaces included, must be a substring of
    the lower-cased capability text, so 'ICU' also matches 'NICU'.  Repeated
    vocabulary rows give repeated matches.

    Each distinct text is matched once.  A term can only occur in a text that
    holds the term's first characters, so an equi-join on those finds every
    candidate and ``contains`` confirms it.  Of a text's pieces only those that
    begin a term are kept, and records find their text's terms by a digest.
    """
    terms = (vocab.select(F.lower("capability").alias("_needle"), normalised_term("capability").alias("_term"))
             .filter(F.col("_term").isNotNull()).withColumn("_gram", F.substring("_needle", 1, GRAM)))
    records = (raw.filter(F.col("address_country") == country).select(*PAIR_COLUMNS, F.lower("capability").alias("_hay"))
               .filter("_hay != ''").withColumn("_text", F.md5("_hay")))
    texts = records.select("_text", "_hay").groupBy("_text").agg(F.first("_hay").alias("_hay"))
    pieces = F.expr(f"flatten(transform(sequence(1, length(_hay)), i -> transform(sequence(1, {GRAM}), n -> substring(_hay, i, n))))")
    begins = terms.agg(F.collect_set("_gram")).scalar()
    found = (texts.select("_text", "_hay", F.explode(F.array_intersect(begins, pieces)).alias("_gram")).join(terms, "_gram")
             .filter(F.col("_hay").contains(F.col("_needle"))).select("_text", "_term"))
    return records.join(found, "_text").select(*PAIR_COLUMNS, F.col("_term").alias("capability"))


def whole_number(c: str | Column) -> Column:
    """Text read as a whole number with surrounding white space allowed, else NULL."""
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(text.rlike(r"^\s*[0-9]+\s*$"), text.try_cast("bigint"))


def survey_bridge(offices: DataFrame, survey: DataFrame) -> DataFrame:
    """Least survey row reached through any post office, per (pincode, state key).

    Offices reach survey rows on normalised district and state; the result is
    one row per postcode and state spelling, so pairs join it without
    multiplying.
    """
    o = offices.select(F.col("pincode").alias("_pin"), state_key("statename").alias("_state_key"),
                       state_key("district").alias("_dk"), state_key("statename").alias("_sk"))
    s = survey.select(state_key("district_name").alias("_dk"), state_key("state_ut").alias("_sk"),
                      F.struct("district_name", "state_ut", *REGIONAL).alias("_row"))
    return (o.join(s, ["_dk", "_sk"], "inner").groupBy("_pin", "_state_key")
            .agg(F.min("_row").alias("_survey")))


def choose_pairs(pairs: DataFrame, offices: DataFrame, survey: DataFrame) -> DataFrame:
    """One pair per (facility_id, capability), NULL ids forming one group.

    A pair reaching a survey row is preferred, then the least district, state,
    unique_id and name, then the remaining columns, so the pick is total.
    """
    bridge = survey_bridge(offices, survey)
    keyed = pairs.withColumns({"_pin": whole_number("address_zipOrPostcode"),
                               "_state_key": state_key("address_stateOrRegion")})
    reached = keyed.join(bridge, ["_pin", "_state_key"], "left")
    rest = [c for c in PAIR_COLUMNS if c not in ("facility_id", "unique_id", "name")]
    order = F.struct(F.col("_survey").isNull().alias("_missing"),
                     F.col("_survey.district_name").alias("_d"), F.col("_survey.state_ut").alias("_s"),
                     F.col("unique_id"), F.col("name"), *[F.col(c) for c in rest], F.col("_survey"))
    best = reached.groupBy("facility_id", "capability").agg(F.min(order).alias("_b"))
    return best.select("facility_id", "capability", "_b.unique_id", "_b.name", *[f"_b.{c}" for c in rest],
                       F.col("_b._survey").alias("_survey"))


def attach_details(chosen: DataFrame, raw: DataFrame) -> DataFrame:
    """Join every registry row with the pair's non-NULL facility_id as details.

    n detail rows give n output rows.  Pairs are chosen from the rows of
    ``raw``, so only those without an id have none; they give one row with NULL
    details.  Adding them apart from the inner join lets adaptive execution
    split a facility id that is hot on either side, and Spark reads no other
    rows for them.
    """
    details = raw.filter(F.col("facility_id").isNotNull()).select(
        "facility_id", *[F.col(c).alias(f"d_{c}") for c in DETAIL_COLUMNS])
    inner = chosen.join(details, "facility_id", "inner")
    missing = chosen.filter(F.col("facility_id").isNull()).select(
        *chosen.columns, *[F.lit(None).cast(details.schema[f"d_{c}"].dataType).alias(f"d_{c}") for c in DETAIL_COLUMNS])
    return inner.select(*chosen.columns, *[f"d_{c}" for c in DETAIL_COLUMNS]).unionByName(missing)


def flag_set(c: Column, dtype: T.DataType) -> Column:
    """A flag is set by true, 1, 'true' or '1'."""
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(c, F.lit(False))
    return F.coalesce(F.lower(F.trim(c.cast("string"))).isin("true", "1"), F.lit(False))


def data_quality_score(staff_type: T.DataType = T.BooleanType()) -> Column:
    """Out of 25: address completeness, contacts, a reached survey district and a staff flag."""
    address = sum((F.col(c).isNotNull().cast("int") for c in
                   ["address_line1", "address_city", "address_stateOrRegion", "address_zipOrPostcode"]), F.lit(0))
    contacts = sum((F.col(f"d_{c}").isNotNull().cast("int") for c in ["phone_numbers", "email", "websites"]), F.lit(0))
    a = F.when(address == 4, 10).when(address == 3, 6).when(address == 2, 2).otherwise(0)
    c = F.when(contacts == 3, 7).when(contacts == 2, 4).when(contacts == 1, 1).otherwise(0)
    survey = F.when(F.col("_survey").isNotNull(), 5).otherwise(0)
    staff = F.when(flag_set(F.col("d_affiliated_staff_presence"), staff_type), 3).otherwise(0)
    return (a + c + survey + staff).cast("int")


def capability_evidence_score() -> Column:
    """Out of 30: the term in the description, specialties, equipment and procedures."""
    desc = F.col("d_description")
    mention = F.when(desc.isNotNull() & F.lower(desc).contains(F.lower(F.col("capability"))), 5.0).otherwise(0.0)
    s = item_count_blank_zero("d_specialties").cast("double")
    e = item_count_blank_zero("d_equipment").cast("double")
    p = item_count_blank_zero("d_procedure").cast("double")
    return mention + F.lit(13.0) * saturate(s, 10) + F.lit(12.0) * saturate(e + p, 15)


def organizational_capacity_score() -> Column:
    """Out of 20: beds, doctors and facts, non-numbers counting 0, no lower clamp."""
    def n(c: str) -> Column:
        return zero_if_missing(parse_decimal(f"d_{c}"))
    return (F.lit(8.0) * saturate(n("capacity"), 200) + F.lit(7.0) * saturate(n("numberDoctors"), 50)
            + F.lit(5.0) * saturate(n("number_of_facts_about_the_organization"), 20))


def regional_health_score() -> Column:
    """Out of 15: the mean of four district percentages, missing ones as 0, divisor 4."""
    vals = [F.coalesce(F.col(f"_survey.{c}"), F.lit(0.0)) for c in REGIONAL]
    total = vals[0] + vals[1] + vals[2] + vals[3]
    return F.lit(15.0) * total / F.lit(400.0)


def digital_presence_score(logo_type: T.DataType = T.BooleanType()) -> Column:
    """Out of 10: social platforms, a logo and followers."""
    platforms = zero_if_missing(F.col("d_distinct_social_media_presence_count").cast("double"))
    followers = zero_if_missing(F.col("d_engagement_metrics_n_followers").cast("double"))
    logo = F.when(flag_set(F.col("d_custom_logo_presence"), logo_type), 2.0).otherwise(0.0)
    return F.lit(5.0) * saturate(platforms, 3) + logo + F.lit(3.0) * saturate(followers, 1000)


def rating(total: Column) -> Column:
    """Evidence rating of an unrounded total."""
    return (F.when(total >= 75, "Strong Evidence").when(total >= 50, "Partial Evidence")
            .when(total >= 25, "Weak Evidence").otherwise("No Evidence"))


def score_capabilities(raw: DataFrame, vocab: DataFrame, offices: DataFrame, survey: DataFrame,
                       country: str = "India") -> DataFrame:
    """Confidence score and rating for every facility and matched capability."""
    chosen = choose_pairs(capability_matches(raw, vocab, country), offices, survey)
    rows = attach_details(chosen, raw)
    staff_t = raw.schema["affiliated_staff_presence"].dataType
    logo_t = raw.schema["custom_logo_presence"].dataType
    parts = rows.select(
        "facility_id", "capability",
        data_quality_score(staff_t).alias("dq"), capability_evidence_score().alias("ce"),
        organizational_capacity_score().alias("oc"), regional_health_score().alias("rh"),
        digital_presence_score(logo_t).alias("dp"))
    total = F.least(F.col("dq") + F.col("ce") + F.col("oc") + F.col("rh") + F.col("dp"), F.lit(100.0))
    return parts.select(
        "facility_id", "capability", F.round(total, 2).alias("confidence_score"), rating(total).alias("confidence_rating"),
        F.col("dq").alias("data_quality_score"), F.round("ce", 2).alias("capability_evidence_score"),
        F.round("oc", 2).alias("organizational_capacity_score"), F.round("rh", 2).alias("regional_health_score"),
        F.round("dp", 2).alias("digital_presence_score"))


def score_distribution(scores: DataFrame) -> DataFrame:
    """Rows, mean, minimum and maximum score per rating, highest mean first."""
    return (scores.groupBy("confidence_rating").agg(
        F.count(F.lit(1)).alias("count"),
        F.round(F.sum(F.col("confidence_score").cast("decimal(12,2)")) / F.count(F.lit(1)), 2).cast("double")
        .alias("avg_score"),
        F.round(F.min("confidence_score"), 2).alias("min_score"),
        F.round(F.max("confidence_score"), 2).alias("max_score"))
        .orderBy(F.col("avg_score").desc(), F.col("confidence_rating")))


def top_scores(scores: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-scoring pairs, ties broken by id (NULLs last) and the other columns."""
    order = [F.col("confidence_score").desc(), F.col("facility_id").asc_nulls_last(), F.col("capability").asc()]
    order += [F.col(c).asc() for c in SCORE_COLUMNS if c not in ("confidence_score", "facility_id", "capability")]
    return scores.select(*SCORE_COLUMNS).orderBy(*order).limit(k)


def capability_summary(scores: DataFrame, silver: DataFrame) -> DataFrame:
    """Per capability: facilities, mean confidence over the joined rows, and states.

    The join of scores with cleaned rows on facility_id multiplies rows (an id
    on n cleaned rows counts each score n times).  Both sides are aggregated
    per id first, so the product is never materialised: the mean is
    sum(score sum x n) / sum(score rows x n).
    """
    s = scores.filter(F.col("facility_id").isNotNull())
    per_pair = s.groupBy("capability", "facility_id").agg(
        F.count(F.lit(1)).alias("m"), F.sum(F.col("confidence_score").cast("decimal(12,2)")).alias("sum_score"))
    cleaned = silver.filter(F.col("facility_id").isNotNull())
    per_id = cleaned.groupBy("facility_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_pair.join(per_id, "facility_id", "inner")
    means = joined.groupBy("capability").agg(
        F.count(F.lit(1)).alias("facility_count"),
        F.round(F.sum((F.col("sum_score") * F.col("n")).cast("decimal(18,2)"))
                / F.sum(F.col("m") * F.col("n")), 2).cast("double")
        .alias("avg_trust_weight"))
    states = (per_pair.select("capability", "facility_id")
              .join(cleaned.filter(F.col("state_canonical").isNotNull()).select("facility_id", "state_canonical").distinct(),
                    "facility_id", "inner")
              .groupBy("capability").agg(F.count_distinct("state_canonical").alias("state_count")))
    return (means.join(states, "capability", "left")
            .select("capability", "facility_count", "avg_trust_weight",
                    F.coalesce("state_count", F.lit(0).cast("bigint")).alias("state_count"))
            .orderBy(F.col("facility_count").desc(), F.col("capability")))


def score_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row counts and approximate quartiles and 90th percentile per capability.

    ``percentile_approx`` is a mergeable sketch: it combines map-side and
    returns values that occur in the data, with rank error about 1/accuracy.
    """
    q = F.percentile_approx("confidence_score", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (scores.groupBy("capability").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("capability", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])]))


def capability_coverage_by_state(scores: DataFrame, silver: DataFrame) -> DataFrame:
    """Per canonical state and capability: distinct facilities by evidence rating.

    Score rows join the cleaned registry's distinct (facility_id, state) pairs,
    so repeated registry rows do not inflate the counts; ``credible`` counts
    facilities with strong or partial evidence.
    """
    states = (silver.filter(F.col("facility_id").isNotNull() & F.col("state_canonical").isNotNull())
              .select("facility_id", "state_canonical").distinct())
    rated = scores.filter(F.col("facility_id").isNotNull()).select("facility_id", "capability", "confidence_rating")
    j = rated.join(states, "facility_id", "inner")
    fid, r = F.col("facility_id"), F.col("confidence_rating")
    return (j.groupBy(F.col("state_canonical").alias("state"), "capability").agg(
        F.count_distinct(fid).alias("facilities"),
        F.count_distinct(F.when(r.isin("Strong Evidence", "Partial Evidence"), fid)).alias("credible"),
        F.count_distinct(F.when(r == "Strong Evidence", fid)).alias("strong"),
        F.count_distinct(F.when(r == "Partial Evidence", fid)).alias("partial"),
        F.count_distinct(F.when(r == "Weak Evidence", fid)).alias("weak"),
        F.count_distinct(F.when(r == "No Evidence", fid)).alias("no_evidence"))
        .orderBy("state", "capability"))
