SELECT
    repeat('0', 5 - length(g.geolocation_zip_code_prefix)) || g.geolocation_zip_code_prefix
        AS geolocation_zip_code_prefix,
    count(*) AS n_points,
    median(geolocation_lat) FILTER (isfinite(geolocation_lat)) AS lat,
    median(geolocation_lng) FILTER (isfinite(geolocation_lng)) AS lng,
    min(geolocation_state) AS state,
    min(geolocation_city) AS city
FROM geolocation g
GROUP BY 1
