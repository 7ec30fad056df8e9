-- WMO weather interpretation codes and their labels.
SELECT * FROM (VALUES
    (0, 'Clear sky'), (1, 'Mainly clear'), (2, 'Partly cloudy'), (3, 'Overcast'), (45, 'Fog'), (48, 'Icy fog'),
    (51, 'Light drizzle'), (53, 'Moderate drizzle'), (55, 'Dense drizzle'), (61, 'Slight rain'),
    (63, 'Moderate rain'), (65, 'Heavy rain'), (71, 'Slight snow'), (73, 'Moderate snow'), (75, 'Heavy snow'),
    (77, 'Snow grains'), (80, 'Slight showers'), (81, 'Moderate showers'), (82, 'Violent showers'),
    (85, 'Slight snow showers'), (86, 'Heavy snow showers'), (95, 'Thunderstorm'),
    (96, 'Thunderstorm w/ slight hail'), (99, 'Thunderstorm w/ heavy hail')
) AS labels(weather_code, label)
