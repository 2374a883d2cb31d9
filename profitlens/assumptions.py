"""Business constants, each one a parameter with the dashboard's default."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Channel:
    name: str
    type: str  # "Organic" or "Paid"
    order_share: float
    spend_share: float
    poas_margin: float


@dataclass(frozen=True)
class Platform:
    name: str
    spend_share: float
    sales_share: float
    margin: float
    cvr: float
    aov: float


# Default channel split of the weekly allocation page: (channel, type, order share,
# spend share, margin used for POAS).  Spend shares add up to 0.9 on purpose.
DEFAULT_CHANNELS: tuple[Channel, ...] = (
    Channel("SEO", "Organic", 0.12, 0.0, 0.0),
    Channel("Social Media", "Organic", 0.08, 0.0, 0.0),
    Channel("Email", "Organic", 0.10, 0.0, 0.0),
    Channel("FB Ads", "Paid", 0.40, 0.4, 0.15),
    Channel("Instagram Ads", "Paid", 0.10, 0.2, 0.15),
    Channel("TikTok Ads", "Paid", 0.20, 0.3, 0.12),
)

# Assumed platform economics: (platform, spend share, sales share, margin, CVR, AOV).
DEFAULT_PLATFORMS: tuple[Platform, ...] = (
    Platform("Meta", 0.7, 0.6, 0.15, 0.024, 48.0),
    Platform("TikTok", 0.3, 0.4, 0.12, 0.018, 42.0),
)


@dataclass(frozen=True)
class Assumptions:
    """Constants of the marts and reports."""

    cogs_rate: float = 0.5
    assumed_aov: float = 45.0
    # Funnel multipliers per order: (impressions, clicks) for Organic and Paid channels.
    organic_impressions_per_order: float = 100.0
    organic_clicks_per_order: float = 10.0
    paid_impressions_per_order: float = 25.0
    paid_clicks_per_order: float = 5.0
    carts_per_order: float = 2.0
    organic_rate: float = 0.10
    paid_rate: float = 0.20
    add_to_cart_rate: float = 0.40
    # Daily health targets: sales, margin and MER should reach them; spend,
    # abandonment and refund rate should stay below them.
    target_sales: float = 5000.0
    target_margin: float = 3000.0
    target_spend: float = 1500.0
    target_mer: float = 3.5
    target_abandon_rate: float = 0.6
    target_refund_rate: float = 0.06
    # Monthly P&L: shipping and fixed opex as shares of net sales.
    shipping_share: float = 0.05
    opex_share: float = 0.15
    ltv_multiplier: float = 2.5
    ltv_cac_multiplier: float = 1.2
    new_customer_share: float = 0.65
    # Stock alerts.
    stock_lookback_days: int = 30
    high_velocity_days: float = 7.0
    low_stock_days: float = 5.0
    channels: tuple[Channel, ...] = field(default=DEFAULT_CHANNELS)
    platforms: tuple[Platform, ...] = field(default=DEFAULT_PLATFORMS)


DEFAULTS = Assumptions()

# Default reporting windows of the three dashboard pages.
HEALTH_WINDOW = (dt.date(2025, 12, 2), dt.date(2025, 12, 31))
WEEK_WINDOW = (dt.date(2025, 12, 25), dt.date(2025, 12, 31))
YEAR_WINDOW = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))
STOCK_AS_OF = dt.date(2025, 12, 31)
FRESHNESS_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Incremental loads start from this cursor value.
INITIAL_CURSOR = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
