-- Wind categories, each from above one speed in km/h up to another.
SELECT * FROM (VALUES
    ('Calm', -1, 5), ('Light breeze', 5, 19), ('Moderate breeze', 19, 38), ('Fresh breeze', 38, 61),
    ('Strong breeze', 61, 88), ('Near gale', 88, 'inf'::DOUBLE)
) AS bands(band, above, up_to)
