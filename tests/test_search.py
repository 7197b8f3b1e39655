from collections import Counter

import pytest

from caremap.plans import search
from tests.oracle import assert_same, rows_of_df

CASES = [
    (search.platform_summary, search.PLATFORM_SUMMARY_SQL, True),
    (search.facility_search_page, search.FACILITY_SEARCH_PAGE_SQL, True),
    (search.facility_search_by_flag, search.FACILITY_SEARCH_BY_FLAG_SQL, True),
    (search.state_lists, search.STATE_LISTS_SQL, True),
    (search.district_indicator_rows, search.DISTRICT_INDICATOR_ROWS_SQL, True),
    (search.referral_search, search.REFERRAL_SEARCH_SQL, True),
    (search.trust_signal_bands, search.TRUST_SIGNAL_BANDS_SQL, False),
    (search.capability_trust, search.CAPABILITY_TRUST_SQL, False),
    (search.trust_signals, search.TRUST_SIGNALS_SQL, False),
    (search.facility_detail, search.FACILITY_DETAIL_SQL, False),
    (search.nearby_referrals, search.NEARBY_REFERRALS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_search_matches_sql(spark, request, job, sql, ordered, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir, ordered)


def test_pages_partition_the_matches(spark, small_dir):
    first = rows_of_df(search.facility_search_page(spark, small_dir, size=40))
    total, pages = first[0][6], first[0][9]
    seen = []
    for p in range(1, pages + 2):
        rows = rows_of_df(search.facility_search_page(spark, small_dir, page=p, size=40))
        seen += [r[:6] for r in rows]
        if p > pages:
            assert rows == []
    # Some facilities are in the registry twice whole, so rows are compared with how often they occur.
    whole = rows_of_df(search.facility_search_page(spark, small_dir, size=total))
    assert len(seen) == total and Counter(seen) == Counter(r[:6] for r in whole)


def test_unknown_referral_capability_is_an_error(spark, small_dir):
    with pytest.raises(ValueError):
        search.referral_search(spark, small_dir, capability="dialysis")


def test_search_text_in_any_case_with_wildcards_quotes_and_backslashes(spark):
    """Names are made up for the test."""
    from caremap.operators.search import search_matches

    names = ["City Care", "100% Care", "O'Neil \"Clinic\"", "Back\\slash Home", "Other"]
    rows = spark.createDataFrame([(i, n, None, "Pune" if i == 4 else None, None, None, "Goa") for i, n in enumerate(names)],
                                 "facility_id long, name string, organization_type string, address_city string, "
                                 "address_stateOrRegion string, address_country string, state_canonical string")
    for text, expected in {"cARE": {0, 1}, "o'neil \"": {2}, "k\\s": {3}, "c_ty": {0}, "1%care": {1}, "pun": {4}, "zz": set()}.items():
        assert {r.facility_id for r in search_matches(rows, text).collect()} == expected, text
