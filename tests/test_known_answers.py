"""Filters, price baskets and data profiles on small tables with hand-made answers."""

from datetime import date

import pytest

from loadcast.operators import explore, prices

GROUPS = [
    (1, "North", "Lake", "Aho", "Private", "Fixed", "Low"),
    (2, "North", "Lake", "Aho", "Business", "Spot", "High"),
    (3, "North", "Coast", "Bay", "Private", "Spot", "Low"),
    (4, "South", "Hill", "Cove", "Business", "Fixed", None),
    (5, None, None, None, "Private", "Fixed", "Low"),
]


@pytest.fixture(scope="module")
def groups(spark):
    return spark.createDataFrame(GROUPS, "group_id long, region string, province string, city string, "
                                         "customer_type string, pricing_type string, pricing_level string")


def test_filters_combine_and_skip_unset_ones(groups):
    def matching(selection):
        return {r.group_id for r in explore.filter_groups(groups, selection).where("matches").collect()}

    assert matching({"region": "North", "customer_type": "Private"}) == {1, 3}
    assert matching({"pricing_level": "High", "city": "all", "region": "", "province": None}) == {2}
    assert matching({"region": "north"}) == set()
    assert explore.filter_groups(groups, {"region": "South"}).count() == len(GROUPS)


def test_facets_ignore_their_own_filter_and_those_below(groups):
    out = {r.facet: r for r in explore.facet_options(groups, {"province": "Lake", "customer_type": "Private", "pricing_type": "Spot"}).collect()}
    assert out["region"].options == ["North"]
    assert out["province"].options == ["Coast"] and not out["province"].selection_valid
    assert out["city"].options == []
    assert out["customer_type"].options == ["Business"] and not out["customer_type"].selection_valid
    assert out["pricing_type"].options == ["Fixed"] and not out["pricing_type"].selection_valid
    assert out["pricing_level"].options == [] and out["pricing_level"].selection_valid


def test_city_click_prefers_a_matching_group(groups):
    out = {r.city: (r.group_id, r.matched) for r in explore.resolve_group(groups, {"customer_type": "Business", "city": "Bay"}).collect()}
    assert out == {"Aho": (2, True), "Bay": (3, False), "Cove": (4, True)}


def test_price_baskets_and_aligned_home_price(spark):
    days = [date(2024, 1, d) for d in (1, 2, 3)]
    rows = [(days[0], "Finland", 10.0), (days[0], "Sweden", 20.0), (days[0], "Germany", 60.0), (days[0], "Spain", 999.0),
            (days[1], "Finland", 30.0), (days[1], "Sweden", None), (days[1], "Latvia", 50.0), (days[2], "Finland", None)]
    zone = prices.zone_price_features(spark.createDataFrame(rows, "price_date date, country string, price_eur_mwh double"))
    first, second, third = zone.orderBy("price_date").collect()
    assert (first.elec_price_nordic_avg, first.elec_price_baltic_avg, first.elec_price_eu_relevant_avg) == (15.0, 50.0, 35.0)
    assert (first.price_fi_vs_nordic, first.price_fi_vs_sweden, first.price_fi_vs_germany) == (-5.0, -10.0, -50.0)
    assert (second.elec_price_sweden, second.elec_price_nordic_avg, third.elec_price_finland) == (20.0, 25.0, 30.0)
    assert first.elec_price_norway is None
    spot = spark.createDataFrame([(days[0], 40.0, 24), (days[1], None, 0)], "date date, price_mean double, n_hours int")
    (row,) = prices.align_home_price(spot, zone).collect()
    assert (row.date, row.elec_price_finland, row.elec_price_nordic_avg, row.price_fi_vs_germany) == (days[0], 40.0, 30.0, -20.0)
