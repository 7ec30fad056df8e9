"""Generate small randomized versions of all input tables, covering the edge cases their schemas allow.

All data is synthetic, including the deliberately malformed response bodies and CSV lines.
Values are sampled from short lists so that ties and exact threshold values are common.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from skyledger.schemas import INPUT_TABLES, MEASURES
from tests.builders import (
    make_arrow_table,
    at,
    expected,
    payload,
    place,
    pull,
    make_reading,
    make_response,
    make_run,
    make_upload,
)

REGISTRY = [
    place("Orvanthe", 50.0, 8.0),
    place("Port Kessavil", 50.03, 8.0),
    place("Dunmarrow", 50.06, 8.0),
    place("Écluse 新町", 50.4, 8.0),
    place("East O'Line", -16.0, 179.99),
    place("West N/S", -16.0, -179.99),
    place("Pole", 90.0, 45.0),
    place("pole", 90.0, -120.0),
    place("Nowhere", None, 3.0),
    place("Beyond", 91.0, 3.0),
    place("Around", 3.0, 181.0),
]
CITIES = [row["city"] for row in REGISTRY[:6]] + ["Beyond", "Unlisted"]
BRANDS = ["acorn", "Ünï/brand=1", "007", "silent"]
CHANNELS = ["email", "display", "paid_search", "Email"]


def build_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    runs = _generate_runs(rng)
    metrics = ["ctr", "open_rate", "cpc", "spend", "clicks", "clicks", "sessions"]
    return {
        "city_registry": REGISTRY,
        "ingest_runs": runs,
        "weather_responses": _generate_responses(rng, runs),
        "hourly_readings": _generate_readings(rng),
        "brands": [
            {
                "brand": "acorn",
                "brand_name": "Acorn",
                "sector": "books",
                "upper_pct": 0.0,
                "alert_drop_pct": 50.0,
            },
            {"brand": "007", "lower_pct": -50.0},
            {"brand": "no_channels", "sector": "toys"},
        ],
        "brand_channels": [
            expected(
                channel,
                rng.choice(metrics),
                brand,
                lower_is_better=rng.choice([True, False, None]),
            )
            for brand in BRANDS
            for channel in CHANNELS[:3]
        ],
        "channel_feed": _generate_feed(rng),
        "export_files": _uploads(rng),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    for name, rows in build_edge_case_tables(seed).items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows), output_dir / f"{name}.parquet"
        )


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(6_000):
        hour = at("2026-05-16T00:00") + timedelta(
            hours=rng.randrange(11 * 24), minutes=rng.choice([0] * 40 + [30])
        )
        row = make_reading(
            hour,
            rng.choice(CITIES + ["Orvanthe"] * 3),
            latitude=rng.choice([50.0, 50.0, 50.0, -16.0, 95.0, None]),
            longitude=rng.choice([8.0, 8.0, 8.0, 180.0, None]),
            temperature_c=rng.choice(
                [10.0, 10.05, 10.1, -0.05, 22.0, 22.1, 60.0, -999.0, None]
            ),
            feels_like_c=rng.choice([10.125, 11.015, 9.0, 61.0, None]),
            humidity_pct=rng.choice([40.0, 100.0, 127.0, None]),
            precipitation_mm=rng.choice([0.0, 0.0, 0.004, 0.125, 0.5, 2.5, -0.1, None]),
            windspeed_kmh=rng.choice(
                [-1.0, -0.5, 5.0, 5.1, 19.0, 38.0, 61.0, 88.0, 88.1, None]
            ),
            weather_code=rng.choice([-1, 0, 56, 57, 61, 99]),
            run_date=rng.choice(
                ["2026-05-18", "2026-05-20", "2026-05-24", "2026-05-25", "2026-05-30"]
            ),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows + rows[:1] * 3_000


def _generate_runs(rng: random.Random) -> list[dict]:
    city_names = CITIES + [
        "",
        " Orvanthe\t",
        "\N{NO-BREAK SPACE}Dunmarrow\N{IDEOGRAPHIC SPACE}",
        "orvanthe",
        "Orvanth",
        "POLE",
        "Pale",
        "ÉCLUSE 新",
        "Opel",
    ]
    return [
        make_run(
            rng.choice(
                [None] + [",".join(rng.choices(city_names, k=rng.randint(1, 14)))] * 5
            ),
            run_id,
            started_at=at("2026-05-22T23:58") + timedelta(days=rng.choice([0, 4, 5])),
            start_date=rng.choice([None, "2026-05-20", "soon"]),
            end_date=rng.choice([None, "2026-02-30"]),
            dry_run=run_id % 4 == 0,
        )
        for run_id in range(1, 31)
    ]


def _body(rng: random.Random) -> str | None:
    hours = rng.choice([0, 3, 6, 30])
    raw_values = [
        1.5,
        -0.25,
        "7",
        "2e1",
        0,
        None,
        "NaN",
        "7f",
        "12,5",
        "",
        True,
        "1e999",
        [1],
    ]
    document = payload(hours, rng.choice(["2026-05-24T20:00", "2026-05-26T21:00"]))
    hourly = document["hourly"]
    for name in [*list(hourly)[1:6], "cloudcover"]:
        hourly[name] = rng.choices(
            raw_values, k=rng.randint(0, 9) if name == "cloudcover" else hours
        )
    hourly["weathercode"] = rng.choices(
        [0, 61.9, "63", -0.5, None, 56, "rain"], [9, 9, 9, 9, 9, 9, 0.3], k=hours
    )
    time_suffixes = [""] * 6 + [":00", "Z", "+05:30", ":30-02:00", " ", ":61", ".000"]
    hourly["time"] = [
        rng.choice([time + rng.choice(time_suffixes)] * 9 + [None, "2026-02-30T01:00"])
        for time in hourly["time"]
    ]
    corruptions = [
        {"hourly": None},
        {"hourly": {}},
        {"hourly": {**hourly, "precipitation": "none"}},
        {"hourly": {**hourly, "windspeed_10m": [1]}},
        {"hourly": {**hourly, "Time": {"zone": "UTC"}}},
        {"latitude": None},
        {"longitude": "4.5"},
    ]
    text = json.dumps(
        {**document, **rng.choice(corruptions + [{}] * 14)},
        indent=rng.choice([None, 1]),
    )
    return rng.choice(
        [text] * 20
        + [
            text[:-9],
            text + " x",
            f"[{text}]",
            text.replace("latitude", "Latitude"),
            "",
            None,
        ]
    )


def _generate_responses(rng: random.Random, runs: list[dict]) -> list[dict]:
    outcomes = [(200, None)] * 9 + [
        (None, None),
        (400, None),
        (None, "timeout"),
        (503, "reset"),
    ]
    rows = []
    for run in runs:
        for list_pos, name in enumerate(
            (run["cities"] or "Orvanthe,Port Kessavil").split(",")[:12]
        ):
            status, error = rng.choice(outcomes)
            fetched_at = run["started_at"] + timedelta(seconds=30 * rng.randrange(30))
            request = {
                "run_id": run["run_id"],
                "list_pos": list_pos,
                "city": name.strip(),
            }
            outcome = {
                "fetched_at": fetched_at,
                "http_status": status,
                "transport_error": error,
            }
            rows.append(make_response(len(rows) + 1, _body(rng), **request, **outcome))
    return rows


def _generate_feed(rng: random.Random) -> list[dict]:
    rows = []
    for campaign_id in range(30):
        for day in rng.sample(range(-58, 2), rng.choice([5, 30, 55])):
            for delay_hours in rng.sample([0, 3, 4, 99, 400], rng.choice([1, 1, 2, 3])):
                counts = {
                    name: rng.choice([None, 0, 10, 10, 11, 9, 200])
                    for name in MEASURES
                    if name != "spend"
                }
                measures = rng.choice(
                    [
                        {
                            **counts,
                            "spend": rng.choice([None, "0", "1.10", "-5.25", "99.99"]),
                        }
                    ]
                    * 9
                    + [{}]
                )
                brand = rng.choice([BRANDS[campaign_id % 3]] * 20 + BRANDS[:3])
                city = rng.choice([CITIES[campaign_id % 4]] * 8 + [None, "orvanthe"])
                row = pull(
                    campaign_id,
                    0,
                    day,
                    brand=brand,
                    channel=CHANNELS[campaign_id // 8],
                    city=city,
                    **measures,
                )
                row["pulled_at"] += timedelta(hours=delay_hours)
                rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_csv_text(rng: random.Random) -> str | None:
    values_by_column = {
        "date": [f"2026-05-{day}" for day in range(10, 28)]
        + ["2026-02-30", "2026-5-19", "19/05/2026", ""],
        "campaign": ["spring", "Spring", '"sale, ""big"""', '" é "', " spring "] * 3
        + ["", '"cut'],
        "city": ["", '""', "Orvanthe"],
        "spend": ["1.5", "20", "0.05", "", "-0.00"] * 6 + ["1.234", "-1", ".5"],
    }
    count_values = ["", "0", "10", "11", '"9"', " 007 "] * 20 + [
        "-3",
        "1.0",
        "1234567890123",
        "٣",
    ]
    header = [
        "date",
        "campaign",
        "city",
        *MEASURES,
        *rng.choice([[], [], ["note"], ["clicks"], [""]]),
    ]
    header = rng.sample(header, len(header) - rng.choice([0, 0, 0, 1]))
    lines = [
        ",".join(
            rng.choice([name, name, f" {name.upper()} ", f'"{name}"'])
            for name in header
        )
    ]
    for _ in range(rng.randrange(30)):
        line = ",".join(
            rng.choice(values_by_column.get(name, count_values)) for name in header
        )
        lines.append(rng.choice([line] * 15 + [line + ",", "", " ", "Total"]))
    text = rng.choice(["", "\N{BYTE ORDER MARK}"]) + rng.choice(["\n", "\r\n"]).join(
        lines + rng.choice([[], [""]])
    )
    return rng.choice([text] * 12 + [None, "", "\n" + text, text.replace(",", ";")])


def _uploads(rng: random.Random) -> list[dict]:
    paths = [
        f"data/{brand}/{channel}.csv" for brand in BRANDS[:3] for channel in CHANNELS
    ]
    unexpected_paths = [
        "data/acorn/notes.txt",
        "data//email.csv",
        "data/acorn/.csv",
        "data/acorn/email (1).csv",
    ]
    upload_times = [
        at("2026-05-19T06:00"),
        at("2026-05-26T00:00"),
        at("2026-05-27T06:00"),
    ]
    return [
        make_upload(
            _generate_csv_text(rng),
            i,
            rng.choice(paths * 2 + unexpected_paths),
            uploaded_at=rng.choice(upload_times),
        )
        for i in range(90)
    ]
