-- over: marketplace model
WITH pts AS (
    SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state, count(*) AS occurrences
    FROM geo_points GROUP BY ALL
),
dist AS (
    SELECT p.*, 2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(g.geolocation_lat) - radians(p.geolocation_lat)) / 2), 2)
               + cos(radians(p.geolocation_lat)) * cos(radians(g.geolocation_lat))
                 * pow(sin((radians(g.geolocation_lng) - radians(p.geolocation_lng)) / 2), 2)))) AS distance_km
    FROM pts p JOIN geolocation g USING (geolocation_zip_code_prefix)
)
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state, distance_km, occurrences
FROM dist WHERE distance_km > 50
