SELECT city, latitude, longitude, problem IS NULL AS valid, problem
FROM (
    SELECT *, CASE
        WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
        WHEN abs(latitude) > 90 THEN 'latitude'
        WHEN abs(longitude) > 180 THEN 'longitude'
    END AS problem
    FROM city_registry
)
