"""A small set of input tables covering edge cases.

All data is synthetic, including the deliberately malformed lines and values.
"""

from datetime import date, datetime, time, timedelta
from math import inf, nan
from random import Random

from fundgauge.schemas import MEASURES, METRIC_TYPES

DAYS = [d for n in range(470) if (d := date(2024, 3, 18) + timedelta(n)).weekday() < 5]
SNAPSHOT_DATES = [
    date(2025, 6, 21) - timedelta(weeks=n) for n in (66, 40, 14, 13, 9, 4, 3, 2, 1, 0)
]

# The last two symbols sort in opposite orders by code point and by UTF-16 code unit.
TRADED_SYMBOLS = [
    "ZQH000",
    "TWIN",
    "TRIPLET",
    "LONER",
    "O'HARE",
    "ALL",
    "",
    "ＦＵＬＬ",
    "𝐁OLD",
]
TRACKER_SYMBOLS = set(TRADED_SYMBOLS) - {"O'HARE", ""}
EDGE_CASE_SYMBOLS = [
    "FLAT",
    "RAMP",
    "ZERO",
    "TINY",
    "NEGATIVE",
    "SHORT",
    "HALTED",
    "BLANK",
    "OLD",
    "NONE",
]
UNKNOWN_SYMBOLS = ["twin", " TWIN ", "straße", "UNKNOWN_AND_LONG"]


def build_edge_case_tables() -> dict[str, list]:
    """Return the rows of all nine input tables, keyed by table name."""
    rng = Random(7)
    return {
        "funds": _build_fund_rows(),
        "fund_listings": _build_listing_rows(),
        "price_bars": _build_price_delivery_rows(rng),
        "price_fetches": _build_fetch_rows(rng),
        "price_lines": _build_csv_line_rows(),
        "fund_metrics": _build_metric_rows(rng),
        "metric_updates": _build_update_rows(rng),
        "recommendations": _build_recommendation_rows(rng),
        "pending_scores": _build_score_rows(),
    }


def _datetime_at(day: date, hour: int = 1) -> datetime:
    return datetime.combine(day, time(hour))


def _build_fund_rows() -> list:
    categories = {"LONER": None, "ALL": None, "O'HARE": "equity", "FLAT": "Equity "}
    return [
        (
            symbol,
            f'{symbol} "Fund", Acc',
            categories.get(symbol, "Equity"),
            datetime(2024, 1, 6),
        )
        for symbol in TRADED_SYMBOLS + EDGE_CASE_SYMBOLS
    ]


def _build_listing_rows() -> list:
    early = datetime(2025, 6, 22)
    late = datetime(2025, 6, 23)
    rows = [
        ("TWIN", "Later", "Bonds", late),
        ("TWIN", "Earlier, with a greater id", "Bonds", early),
        ("TWIN", None, "Rejected although latest", datetime(2025, 6, 24)),
        ("RAMP", "Tie", "Equity", late),
        ("RAMP", "Tie, category cleared", None, late),
        ("twin", "", "", early),
        ("𝐁" * 10, "𝐁" * 200, "𝐁" * 100, early),
        ("X" * 11, "Symbol too long", None, early),
        ("NAME", "n" * 201, None, early),
        ("CATEGORY", "Category too long", "c" * 101, early),
        (None, "No symbol", None, early),
        (None, None, "c" * 101, early),
    ]
    return [(listing_id, *row) for listing_id, row in enumerate(rows)]


def _build_price_histories(rng: Random) -> dict[str, dict[date, float | None]]:
    market_returns = [rng.gauss(0, 0.015) for _ in DAYS]
    closes = {}
    for symbol in TRADED_SYMBOLS + ["ZERO", "TINY", "NEGATIVE", "HALTED", "twin"]:
        noise_stddev = 0.002 if symbol in TRACKER_SYMBOLS else 0.02
        price, closes[symbol] = 50.0, {}
        for day, market_return in zip(DAYS, market_returns):
            price *= 1 + market_return + rng.gauss(0, noise_stddev)
            if rng.random() > 0.005:
                closes[symbol][day] = round(price * 64) / 64
    closes["ZERO"] |= {DAYS[20]: 0.0, DAYS[-6]: 0.0}
    closes["TINY"] |= {DAYS[30]: 2.0**-20}
    closes["NEGATIVE"] |= {
        DAYS[0]: None,
        DAYS[1]: nan,
        DAYS[300]: -3.0,
        DAYS[320]: -inf,
    }
    closes["HALTED"] |= dict.fromkeys(DAYS[240:])
    closes["FLAT"] = dict.fromkeys(DAYS, 10.125)
    closes["RAMP"] = {day: 100.0 + n for n, day in enumerate(DAYS) if not 280 < n < 295}
    closes["SHORT"] = dict.fromkeys(DAYS[-5:], 7.0)
    closes["BLANK"] = dict.fromkeys(DAYS[-9:], inf)
    closes["OLD"] = {date(2023, 6, 28) - timedelta(n): 5.0 + n for n in range(9)}
    return closes | {
        symbol: dict.fromkeys(DAYS[:2], 1.0) for symbol in UNKNOWN_SYMBOLS[1:]
    }


def _build_price_delivery_rows(rng: Random) -> list:
    rows = [
        (None, DAYS[0], 1.0, 1, _datetime_at(DAYS[5])),
        ("NO_DATE", None, 1.0, 1, _datetime_at(DAYS[5])),
    ]
    for symbol, history in _build_price_histories(rng).items():
        for day, close in history.items():
            fetched_at = _datetime_at(day + timedelta(5 - day.weekday()))
            volume = rng.choice([None, 0, 2**62, *range(100, 120)])
            delayed_at = fetched_at + timedelta(weeks=rng.choice([0, 1, 5, 16]))
            rows.append(
                (
                    symbol,
                    day,
                    close,
                    volume,
                    delayed_at if rng.random() < 0.02 else fetched_at,
                )
            )
            if symbol in TRADED_SYMBOLS and rng.random() < (
                0.3 if symbol == "ZQH000" else 0.02
            ):
                missing_closes = [None, nan] if symbol == "O'HARE" else []
                corrected_close = rng.choice([close, close + 1 / 64, *missing_closes])
                rows.append(
                    (symbol, day, corrected_close, rng.choice([volume, 5]), delayed_at)
                )
    # Correcting a close to zero invalidates the weekly return of a later bar.
    rows.append(("RAMP", DAYS[40], 0.0, 1, datetime(2025, 6, 22)))
    rng.shuffle(rows)
    rows_with_ids = [(index - 5, *row) for index, row in enumerate(rows)]
    return rows_with_ids + rng.sample(rows_with_ids, 100)


def _build_fetch_rows(rng: Random) -> list:
    def make_bars(start: datetime, count: int) -> list:
        return [
            {
                "ts": start + timedelta(n),
                "close": 20 + rng.randrange(64) / 32,
                "volume": n + 0.9,
            }
            for n in range(count)
        ]

    spring = datetime(2025, 3, 3, 4, 30)
    autumn = datetime(2025, 4, 1, 13, 30)
    malformed_bars = [
        None,
        {"ts": None, "close": 1.0},
        {"ts": spring, "close": nan, "volume": -1.9},
        {"ts": spring, "close": inf, "volume": 2.0**63},
        {"ts": spring + timedelta(9), "close": None, "volume": nan},
    ]
    timezones = [
        "Asia/Tokyo",
        None,
        "asia/tokyo",
        "Asia/Tokyo ",
        "Japan",
        "+09:00",
        "Mars/Base",
        "",
    ]
    responses = [
        ("TWIN", "America/New_York", None, make_bars(spring, 40) + malformed_bars),
        (
            "TWIN",
            "America/Argentina/Buenos_Aires",
            None,
            make_bars(datetime(2025, 6, 2, 2), 7),
        ),
        ("RAMP", "Australia/Sydney", None, make_bars(autumn, 12)),
        *(
            ("NEWCOMER", tz, None, make_bars(datetime(2025, 6, 1, 15), 6))
            for tz in timezones
        ),
        ("NONE", None, "timed out", make_bars(spring, 2)),
        ("NONE", None, "", None),
        ("NONE", None, "refused", []),
        ("none", None, "refused", None),
        ("BLANK", None, None, None),
        ("BLANK", None, None, []),
    ]
    fetch_times = [
        datetime(2025, 3, 8, 1),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 6),
    ]
    return [
        (n, row[0], fetch_times[n // 6], *row[1:]) for n, row in enumerate(responses)
    ]


def _build_csv_line_rows() -> list:
    header = "Symbol,Date,Open,High,Low,Close,Volume"
    lines = [
        header,
        "FILED,2025-03-04 00:00:00-05:00,1,2,3,4.50,600",
        "FILED,2025-03-04,?,?,?,4.75,-0.9",
        " filed , 2025-03-05junk ,,,, NaN , ",
        "TWIN,2025-03-04,1,1,1,1,123456789012345678.9",
        "HUGE,2024-02-29,1,1,1,-123456789012345678.5,999999999999999999",
        "",
        "   ",
        "\t",
        f" {header}",
        "FILED,2025-02-30,1,1,1,1,1",
        "FILED,2025-3-4,1,1,1,1,1",
        "FILED,0000-01-01,1,1,1,1,1",
        "FILED,2025-03-04,1,1,1,1,50,1",
        "FILED,2025-03-04,1,1,1,1",
        " ,2025-03-04,1,1,1,1,1",
        *(
            f"FILED,2025-03-06,1,1,1,1,{n}"
            for n in ("1e3", "+1", "1.", ".5", "nan", "٣", "1" * 19)
        ),
        "FILED,2025-03-06,1,1,1,1,1\r",
        "FILED,2025-03-06,1,1,1,$5,1",
        "FILED,2025-03-06,1,1,1,$5,1",
    ]
    return [("a.csv", n, line) for n, line in enumerate(lines, 1)] + [
        ("B.csv", 99, lines[1]),
        ("blank.csv", 1, header),
    ]


def _build_metric_rows(rng: Random) -> list:
    rows = []
    for symbol in TRADED_SYMBOLS + ["FLAT", "SHORT", "HALTED", "BLANK", "twin"]:
        days = DAYS[-12:-8] if symbol == "SHORT" else DAYS[:-6]
        for n, day in enumerate(days):
            row = {name: round(rng.gauss(0, 0.1), 2) for name in MEASURES}
            for name in ("close_price", "volume", "sma_50", "sma_200"):
                row[name] = rng.choice([97, 99, 100, 101, 103])
            row["rsi_14"] = rng.choice([0, 30, 30.0001, 50, 70, 70, 100])
            row["returns_6m"] = 0.1
            for name in row:
                if rng.random() < 0.05 or (
                    name == "returns_1y" and n < 20 + 3 * len(symbol)
                ):
                    row[name] = None
            if rng.random() < 0.03:
                row[rng.choice(["close_price", "sma_50", "sma_200"])] = 0
            if symbol == "FLAT" or (symbol == "HALTED" and n > 10):
                row["sharpe_ratio"] = None
            if symbol == "BLANK" or (symbol == "TWIN" and n < 8):
                row["close_price"] = None
            rows.append(
                {
                    "fund_symbol": symbol,
                    "date": day,
                    "created_at": _datetime_at(day, 6),
                    **row,
                }
            )
    rng.shuffle(rows)
    return rows


def _build_update_rows(rng: Random) -> list:
    edge_cases = [
        {},
        {"close_price": 1.005, "sma_50": -1.005, "rsi_14": 0.00005, "volume": -7.9},
        {
            "close_price": 2.0049999996,
            "returns_1w": 0.0000499994,
            "sma_200": 99999999.994,
        },
        {"close_price": nan, "sharpe_ratio": -inf, "volume": inf, "rsi_14": None},
        {"sma_50": 0.0},
        {"close_price": 1e7, "sma_200": 1e-305},
        {"close_price": 99999999.995},
        {"sharpe_ratio": -9999.99995},
        {"returns_1y": 1e300},
        {"volume": 2.0**63},
        {"date": None},
        {"fund_symbol": None},
        *({"fund_symbol": symbol} for symbol in UNKNOWN_SYMBOLS),
        {"date": DAYS[-8]},
    ]
    rows = []
    for batch_id, edge_case in enumerate(edge_cases * 2):
        for day, overrides in ((DAYS[-8], {}), (DAYS[-1 - batch_id % 7], edge_case)):
            row = {name: rng.uniform(0.5, 2) for name in METRIC_TYPES}
            row |= {
                "fund_symbol": TRADED_SYMBOLS[batch_id % 3],
                "date": day,
                "batch_id": batch_id,
            }
            rows.append(
                row | {"sent_at": _datetime_at(DAYS[-2], rng.randrange(3))} | overrides
            )
    rng.shuffle(rows)
    return [{"update_id": update_id, **row} for update_id, row in enumerate(rows)]


def _build_recommendation_rows(rng: Random) -> list:
    labels = ["STRONG_SELL", "SELL", "HOLD", "BUY", "BUY", "STRONG_BUY"] * 2
    labels += ["buy", "HOLD ", "NOT_RATED_THIS_WEEK"]
    rows = [
        (
            symbol,
            rng.choice(labels),
            rng.choice([None, 0, 0.0005, 0.3, 0.5555, 0.5555, 0.9999, 1, 1.5, -0.25]),
            rng.choice([None, 0, 0.5, -0.05, 12345678.9]),
            week,
            _datetime_at(
                week + timedelta(rng.choice([0, 0, 0, 30])), rng.choice([1, 6])
            ),
        )
        for symbol in [*TRADED_SYMBOLS, *EDGE_CASE_SYMBOLS, "twin", None]
        for week in [*SNAPSHOT_DATES, date(2025, 5, 5)]
        for _ in range(rng.choice([0, 1, 1, 1, 3]))
    ]
    rng.shuffle(rows)
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _build_score_rows() -> list:
    distributions = [
        ([0, 1, 2, 3, 4], [0.1, 0.1, 0.1, 0.1, 0.6]),
        ([4, 1, 3], [0.4, 0.2, 0.4]),
        ([2], [0.0]),
        ([1, 2], [0.12345, 0.1]),
        ([1, 1], [0.5, 0.5]),
        ([1, 5], [0.5, 0.5]),
        ([-1], [1.0]),
        ([1, None], [0.5, 0.5]),
        ([1, 2], [0.5, None]),
        ([1, 2], [0.5, nan]),
        ([1, 2], [40.0, 60.0]),
        ([1, 2], [1.0]),
        ([], []),
        (None, [1.0]),
        ([1], None),
    ]
    rows = [("TWIN", DAYS[-2], 10.0, *distribution) for distribution in distributions]
    rows += [
        ("ALL", None, p, *distributions[0])
        for p in (None, nan, inf, 1.005, -2.675, 1e8, 1e300)
    ]
    rows += [(symbol, DAYS[-2], 1e9, *distributions[0]) for symbol in (None, "twin")]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[:2] + rows_with_ids[-2:]
