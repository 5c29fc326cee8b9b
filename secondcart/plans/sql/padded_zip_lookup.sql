-- The zip lookup with the leading zeros of its keys restored.
SELECT
    geolocation_zip_code_prefix AS spelling,
    repeat('0', 5 - length(spelling)) || spelling AS zip,
    coalesce(isfinite(lat) AND isfinite(lng), false) AS has_point,
    CASE WHEN has_point THEN radians(lat) END AS phi,
    CASE WHEN has_point THEN radians(lng) END AS theta
FROM zip_lookup
