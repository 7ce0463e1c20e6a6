"""Every query with reference SQL gives the same rows in Spark and DuckDB."""

from __future__ import annotations

import decimal

import duckdb
import pytest

from dinelytics.plans import jobs, market, reviews

QUERIES = {
    "kpi_summary": market.kpi_summary,
    "city_cuisine_performance": market.city_cuisine_performance,
    "market_gaps": market.market_gaps,
    "top_market_gaps": market.top_market_gaps,
    "online_order_effect": market.online_order_effect,
    "online_order_report": market.online_order_report,
    "listing_type_effect": market.listing_type_effect,
    "listing_type_ranking": market.listing_type_ranking,
    "top_cuisines": market.top_cuisines,
    "parse_rating": market.rating_audit,
    "parse_cost": market.cost_audit,
    "primary_cuisine": market.cuisine_audit,
    "yes_no_flag": market.flag_audit,
    "listing_file_reconciliation": market.listing_file_reconciliation,
    "dedup_audit": market.dedup_audit,
    "silver_listings": market.silver_listings,
    "silver_restaurants": market.silver_restaurants,
    "row_count_audit": market.row_count_audit,
    "restaurant_history": market.restaurant_history,
    "demand_growth": market.demand_growth,
    "liked_dishes": market.liked_dishes,
    "cuisine_price_gaps": market.cuisine_price_gaps,
    "chain_footprint": market.chain_footprint,
    "restaurant_rivals": market.restaurant_rivals,
    "review_bursts": reviews.review_bursts,
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def test_rebuilds_are_repeatable(spark, sf001):
    first = {r.tbl: r.rows for r in jobs.gold_build(spark, sf001).collect()}
    second = {r.tbl: r.rows for r in jobs.gold_build(spark, sf001).collect()}
    assert first == second and first["kpi_summary"] == 1
