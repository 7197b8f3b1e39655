import time

import pytest

from caremap.operators.repair import propose_corrections
from caremap.plans import cleaning
from tests.oracle import assert_same

CASES = [
    (cleaning.clean_registry_text, cleaning.CLEAN_REGISTRY_TEXT_SQL, False),
    (cleaning.validate_coordinates, cleaning.VALIDATE_COORDINATES_SQL, False),
    (cleaning.misaligned_suspects, cleaning.MISALIGNED_SUSPECTS_SQL, False),
    (cleaning.match_keys, cleaning.MATCH_KEYS_SQL, False),
    (cleaning.canonical_states, cleaning.CANONICAL_STATES_SQL, False),
    (cleaning.trust_weights, cleaning.TRUST_WEIGHTS_SQL, False),
    (cleaning.trust_weight_histogram, cleaning.TRUST_WEIGHT_HISTOGRAM_SQL, True),
    (cleaning.facility_tags, cleaning.FACILITY_TAGS_SQL, False),
    (cleaning.gazetteer_rows, cleaning.GAZETTEER_SQL, False),
    (cleaning.places_rows, cleaning.PLACES_SQL, False),
    (cleaning.map_element_rows, cleaning.MAP_ELEMENTS_SQL, False),
    (cleaning.entity_rows, cleaning.ENTITIES_SQL, False),
    (cleaning.postal_rows, cleaning.POSTAL_SQL, False),
    (cleaning.postcode_attributes, cleaning.POSTCODE_ATTRIBUTES_SQL, False),
    (cleaning.city_centroids, cleaning.CITY_CENTROIDS_SQL, False),
    (cleaning.name_points, cleaning.NAME_POINTS_SQL, False),
    (cleaning.cleaned_registry, cleaning.ENRICHED_REGISTRY_SQL, False),
    (cleaning.coord_source_counts, cleaning.COORD_SOURCE_COUNTS_SQL, True),
    (cleaning.enrichment_gaps, cleaning.ENRICHMENT_GAPS_SQL, True),
    (cleaning.enrichment_by_state, cleaning.ENRICHMENT_BY_STATE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_cleaning_matches_sql(spark, request, job, sql, ordered, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir, ordered)


def test_failed_corrections_are_retried_together_and_pauses_do_not_add_up(spark):
    def complete(prompt):
        if int(prompt) % 2:
            raise RuntimeError("made-up outage")
        return "reply " + prompt

    prompts = spark.range(100).selectExpr("cast(id as string) as row_key", "cast(id as string) as prompt").coalesce(1)
    started = time.monotonic()
    replies = {r.row_key: r.reply for r in propose_corrections(prompts, complete, backoff_seconds=(0.5, 0.5)).collect()}
    assert time.monotonic() - started < 25  # 50 failures with two pauses each would wait for 50 seconds
    assert replies == {str(n): None if n % 2 else f"reply {n}" for n in range(100)}
