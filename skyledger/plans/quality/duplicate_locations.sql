-- uses: nearby_cities
WITH RECURSIVE links AS (SELECT city, neighbour FROM nearby_cities WHERE km <= 5),
reached AS (
    FROM links
    UNION
    SELECT reached.city, links.neighbour FROM reached JOIN links ON reached.neighbour = links.city
)
SELECT city, min(neighbour) AS area, count(*) AS area_size FROM reached GROUP BY city
