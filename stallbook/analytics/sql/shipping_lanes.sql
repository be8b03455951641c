-- uses: sales
WITH totals AS (
    SELECT seller_state, state AS buyer_state, count(*) AS lines, sum(price) AS revenue,
           sum(freight_value) AS freight, sum(freight_cents) AS charges,
           charges + sum(price_cents) AS paid,
           avg(2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine)))) AS mean_km
    FROM (SELECT *, sin(radians(lat - seller_lat) / 2) ** 2
                    + cos(radians(lat)) * cos(radians(seller_lat))
                      * sin(radians(lng - seller_lng) / 2) ** 2 AS haversine
          FROM sales)
    GROUP BY seller_state, state
)
SELECT seller_state, buyer_state, lines, revenue::DECIMAL(20, 2) AS revenue,
       freight::DECIMAL(20, 2) AS freight,
       (((20000 * charges + paid)
         // nullif(2 * paid, 0))::BIGINT * 0.01)::DECIMAL(5, 2) AS freight_pct,
       mean_km
FROM totals
