-- uses: validate_city_registry
-- Distances between cities, each with itself too, that lie within half a degree (55 km) of latitude.
SELECT a.city, b.city AS neighbour,
       2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS km
FROM validate_city_registry a
JOIN validate_city_registry b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
WHERE a.valid AND b.valid
