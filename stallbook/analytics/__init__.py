"""Analytics that extend the standard reports: growth, hub placement, loyalty and assortment."""
