"""The twenty standard reports. Each takes a `Warehouse` and returns a lazy DataFrame.

In all reports, `lines` counts sold order lines, `orders` counts distinct orders, and `revenue` is
the sum of prices excluding freight. Each order has its own `customer_id`; `customer_unique_id`
identifies the customer across orders. A sale's `state` comes from the customer's zip code.
"""
