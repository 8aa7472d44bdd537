"""Registry of the five views, keyed by the names exposed to SQL users and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.sources.marketplace import Marketplace
from marketlens.views.calendar import build_date_dimension
from marketlens.views.locations import build_zip_centroids
from marketlens.views.orders import build_order_facts
from marketlens.views.reviews import build_latest_reviews
from marketlens.views.sellers import build_seller_performance

LOCATIONS_VIEW = "v_geolocation"
REVIEWS_VIEW = "v_reviews_clean"
FACTS_VIEW = "v_order_facts"
SELLERS_VIEW = "v_seller_performance"
CALENDAR_VIEW = "v_date_dim"


def build_views(market: Marketplace) -> dict[str, DataFrame]:
    """Return all five views as lazily evaluated DataFrames, keyed by name."""
    return {
        LOCATIONS_VIEW: build_zip_centroids(market.geolocation),
        REVIEWS_VIEW: build_latest_reviews(market.reviews),
        FACTS_VIEW: build_order_facts(market),
        SELLERS_VIEW: build_seller_performance(market),
        CALENDAR_VIEW: build_date_dimension(market.orders),
    }
