-- uses: current_readings, nearby_cities
WITH RECURSIVE wet AS (
    SELECT *, row_number() OVER (ORDER BY day, city) AS id
    FROM (SELECT city, day, sum(plausible_rain) AS rain FROM current_readings GROUP BY ALL)
    WHERE rain >= 10
), links AS (
    SELECT a.id, b.id AS other
    FROM wet a JOIN nearby_cities n USING (city) JOIN wet b ON b.city = n.neighbour
    WHERE km <= 50 AND abs(a.day - b.day) <= (a.city = b.city)::INT
), reached AS (
    FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
)
SELECT w.city, w.day::VARCHAR AS date, w.rain::DOUBLE AS rain_mm,
       o.day::VARCHAR AS origin_date, o.city AS origin_city, system_size
FROM (SELECT id, min(other) AS origin, count(*) AS system_size FROM reached GROUP BY id)
JOIN wet w USING (id)
JOIN wet o ON o.id = origin
