from datetime import date, timedelta
from decimal import Decimal

import pytest

from skyledger.jobs.publishing import PublicationStore, read_refresh
from skyledger.operators.marketing import advice, insights, scorecard, weekly
from tests.builders import REFRESH_DATE, at, expected, pull, table, make_upload, values

LAST_REFRESH = REFRESH_DATE - timedelta(weeks=1)


def make_inputs(spark, pulls, *channels):
    return table(spark, "channel_feed", pulls), table(
        spark, "brand_channels", list(channels)
    )


def make_inputs_with_changes(spark, changes, **options):
    """Build feed and channel DataFrames where each channel's clicks go from 100 to 100 + change (None means no data)."""
    pulls = [
        pull(i, -2, channel=channel, clicks=100) for i, channel in enumerate(changes)
    ]
    pulls += [
        pull(i, channel=channel, clicks=100 + change)
        for i, (channel, change) in enumerate(changes.items())
        if change is not None
    ]
    return make_inputs(
        spark, pulls, *(expected(channel, **options) for channel in changes)
    )


def test_ratio_metric_is_computed_as_ratio_of_sums(spark):
    pulls = [
        pull(clicks=1, impressions=1),
        pull(day=1, clicks=0, impressions=99),
        pull(day=1, campaign_id=2, clicks=4),
    ]
    metrics_df = weekly.compute_weekly_metrics(
        *make_inputs(spark, pulls, expected(metric="ctr")), REFRESH_DATE
    )
    assert values(metrics_df, "week_start", "value", "days") == [
        (date(2026, 5, 19), 5.0, 2)
    ]


def test_missing_week_is_not_filled_from_older_week(spark):
    inputs_with_gap = make_inputs(
        spark, [pull(week=-3, clicks=5), pull(clicks=9)], expected()
    )
    changes_df = weekly.with_week_over_week(
        weekly.compute_weekly_values(*inputs_with_gap, REFRESH_DATE)
    )
    assert values(changes_df, "prior_value", "status") == [(None, None)] * 2
    assert values(
        weekly.compute_weekly_trend(*inputs_with_gap, REFRESH_DATE),
        "trend",
        "weeks_with_data",
    ) == [([None, 5.0, None, 9.0], 2)]


def test_cards_show_direction_status_and_missing_data(spark):
    comparison_df = weekly.compare_weeks(
        *make_inputs_with_changes(
            spark, {"a": 1_123, "b": 10, "c": 0, "d": -10, "e": -100, "f": None}
        ),
        REFRESH_DATE,
    )
    assert values(
        scorecard.channel_cards(comparison_df),
        "channel",
        "value_text",
        "arrow",
        "colour",
        "status",
        "note",
    ) == [
        ("a", "1,223", "▲", "green", "On track", None),
        ("b", "110", "▲", "green", "Watch", None),
        ("c", "100", "●", "amber", "Watch", None),
        ("d", "90", "●", "amber", "Watch", None),
        ("e", "0", "▼", "red", "Underperforming", None),
        ("f", None, None, "grey", None, "No data this week"),
    ]


def test_rising_cost_has_down_direction_and_breaches_custom_threshold(spark):
    comparison_df = weekly.compare_weeks(
        *make_inputs_with_changes(spark, {"a": 19}, lower_is_better=True), REFRESH_DATE
    )
    brands_df = table(spark, "brands", [{"brand": "acorn", "lower_pct": -15.0}])
    assert values(scorecard.channel_cards(comparison_df), "direction", "status") == [
        ("down", "On track")
    ]
    assert values(
        scorecard.compute_custom_threshold_status(comparison_df, brands_df)
    ) == [("acorn", "a", -19.0, 10.0, -15.0, "Underperforming")]


@pytest.mark.parametrize(
    ("changes", "sentence"),
    [
        ({"display": 5, "email": 31}, "email is your standout this week (+31% clicks)"),
        (
            {"display": -18, "email": 18, "affiliate": None},
            "display is the one to watch (-18% clicks)",
        ),
    ],
)
def test_focus_highlight_selects_largest_absolute_change(spark, changes, sentence):
    comparison_df = weekly.compare_weeks(
        *make_inputs_with_changes(spark, changes), REFRESH_DATE
    )
    assert values(scorecard.build_focus_highlight(comparison_df), "sentence") == [
        sentence
    ]


def test_campaign_contributions_sum_to_ratio_change(spark):
    pulls = [
        pull(1, -2, clicks=10, impressions=100),
        pull(1, clicks=10, impressions=100),
        pull(2, clicks=50, impressions=300),
    ]
    movers_df = insights.campaign_movers(
        *make_inputs(spark, pulls, expected(metric="ctr")), REFRESH_DATE
    )
    assert values(movers_df, "place", "campaign_id", "contribution") == [
        (1, 2, 12.5),
        (2, 1, -7.5),
    ]


def test_recommendations_are_ranked_by_priority(spark):
    pulls = [
        pull(1, channel="display", clicks=50, spend="900", conversions=30),
        pull(1, -2, channel="display", clicks=100),
        pull(2, channel="paid_search", clicks=1, spend="400", conversions=40),
        pull(3, channel="paid_social", clicks=1, spend="1", conversions=2),
        pull(4, brand="birch", clicks=1),
        pull(5, brand="birch", channel="display", clicks=1),
    ]
    channels = [
        expected(name) for name in ("display", "paid_search", "paid_social", "email")
    ]
    channels += [expected(name, brand="birch") for name in ("email", "display")]
    result_df = advice.build_recommendations(
        *make_inputs(spark, pulls, *channels), table(spark, "brands", []), REFRESH_DATE
    )
    assert values(result_df.drop("reason")) == [
        ("acorn", 1, "restore_data", "email", None, None),
        ("acorn", 2, "investigate", "display", None, None),
        ("acorn", 3, "shift_budget", "display", "paid_search", Decimal(90)),
        ("birch", 1, "hold", None, None, None),
    ]
    assert "a conversion costs 30.00 in display but 10.00 in paid_search" in values(
        result_df, "reason"
    )


class TestPublications:
    @pytest.fixture
    def published(self, spark, tmp_path):
        return PublicationStore(spark, str(tmp_path))

    def test_rerun_overwrites_only_scorecards_for_same_refresh_date(
        self, spark, published, tmp_path
    ):
        def run_refresh(refresh_date, clicks, *brands):
            uploads_df = table(
                spark,
                "export_files",
                [
                    make_upload(
                        f"date,campaign,clicks\n2026-05-18,a,{clicks}\n2026-05-19,a,{clicks}\nTotal",
                        clicks,
                    )
                ],
            )
            published.refresh_scorecards(
                uploads_df,
                table(
                    spark, "brand_channels", [expected(brand=brand) for brand in brands]
                ),
                refresh_date,
            )

        run_refresh(LAST_REFRESH, 1, "acorn")
        run_refresh(REFRESH_DATE, 2, "acorn", "gone")
        for _ in range(2):
            run_refresh(REFRESH_DATE, 3, "acorn", "../Odd Brand")
        assert values(published.read_scorecards(LAST_REFRESH), "brand", "value") == [
            ("acorn", 1.0)
        ]
        assert values(published.read_scorecards(REFRESH_DATE), "brand", "value") == [
            ("../Odd Brand", None),
            ("acorn", 3.0),
        ]
        assert values(
            published.read_scorecards(REFRESH_DATE, "../Odd Brand"), "note"
        ) == ["No data this week"]
        assert published.read_scorecards(REFRESH_DATE, "gone").count() == 0
        rejected_rows = values(
            published.quarantine.read(), "file_id", "line_no", "error"
        )
        assert rejected_rows == [(file_id, 4, "malformed") for file_id in (1, 2, 3)]

    def test_later_pulls_do_not_change_earlier_snapshot(self, spark, published):
        channels_df = table(spark, "brand_channels", [expected()])
        pulls = [
            pull(week=-2, clicks=10),
            pull(week=-2, clicks=20, pulled_at=at("2026-05-19T08:00:01")),
        ]
        for refresh_dates in (
            [LAST_REFRESH],
            [REFRESH_DATE],
            [LAST_REFRESH, LAST_REFRESH],
        ):
            published.store_snapshots(
                table(spark, "channel_feed", pulls), channels_df, refresh_dates
            )
        assert values(
            published.read_snapshots("acorn"), "refresh_date", "value", "prior_value"
        ) == [
            (LAST_REFRESH, 10.0, None),
            (REFRESH_DATE, None, 20.0),
        ]

    def test_republishing_without_metric_drop_clears_alerts(self, spark, published):
        for change, expected_alerts in ((-11, [-11.0]), (-10, [])):
            published.publish_alerts(
                *make_inputs_with_changes(spark, {"email": change}),
                table(spark, "brands", []),
                REFRESH_DATE,
            )
            assert (
                values(read_refresh(published.alerts, REFRESH_DATE), "wow_pct")
                == expected_alerts
            )

    def test_per_brand_page_reads_match_full_refresh_read(self, spark, published):
        brands_df = table(spark, "brands", [{"brand": "acorn"}, {"brand": "birch"}])
        published.publish_pages(
            *make_inputs_with_changes(spark, {"email": 20, "display": None}),
            brands_df,
            REFRESH_DATE,
        )
        brand_pages = [
            values(published.read_page(REFRESH_DATE, brand))[0]
            for brand in ("acorn", "birch")
        ]
        assert brand_pages == values(read_refresh(published.pages, REFRESH_DATE))
        assert brand_pages == [
            ("acorn", None, 2, 1, 0, 0, ["display"], "email", 20.0, date(2026, 5, 19)),
            ("birch", None, 0, 0, 0, 0, [], None, None, None),
        ]
