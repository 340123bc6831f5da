"""Generators for edge-case input tables. All data is synthetic, and malformed values are intentional."""

import csv
import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.building import HEADER, make_csv_line

TIMESTAMP_STRINGS = [
    "05/04/2002 11:59:59 PM",
    "5/5/2002 12:0:0 am",
    "05/13/2002 12:30:00 PM",
    "09/30/2002 01:00:00 AM",
    "10/01/2002 01:00:00 AM",
    "12/31/2013 11:59:59 PM",
    "01/01/2014 12:00:00 AM",
    "01/01/2016 12:12:12 Pm",
    "03/13/2016 02:30:00 AM",
    "02/29/2016 1:12:00 PM",
    "12/31/2017 10:00:00 AM",
    "10/15/2018 10:00:00 PM",
    "10/16/2018 10:00:00 PM",
    "10/22/2018 10:00:00 PM",
    "12/31/2019 11:00:00 PM",
    "11/01/2022 11:00:00 PM",
    "11/02/2022 11:00:00 PM",
    "01/20/2023 12:00:00 AM",
    "07/15/2023 11:59:59 PM",
    "07/16/2023 12:00:00 AM",
    "07/29/2023 09:00:00 AM",
    "10/10/1582 01:00:00 AM",
    "01/02/0999 01:00:00 AM",
    "12/31/9999 11:59:59 PM",
    "02/29/2015 01:00:00 AM",
    "13/01/2016 01:00:00 AM",
    "00/10/2016 01:00:00 AM",
    "03/09/2016 00:30:00 AM",
    "03/09/2016 13:30:00 PM",
    "03/09/2016 01:60:00 PM",
    "03/09/2016 01:30:60 PM",
    "03/09/16 01:30:00 PM",
    "03/09/2016  01:30:00 PM",
    " 03/09/2016 01:30:00 PM",
    "03/09/2016 01:30:00 PM\n",
    "03/09/2016",
    "２/9/2016 01:30:00 PM",
    "",
]
CRIME_TYPES = ["THEFT", " theft ", "NARCOTICS", "Weapons Violation"] * 8 + [
    "",
    "  ",
    "THEFT\t",
    "VOL AGGRAVÉ",
    "vol aggravé",
]
CRIME_TYPES += [
    'O\'BRIEN "X"',
    "A\\B",
    "WEAPONS  VIOLATION",
    "\U0001f6a8",
    "￠",
    *"BCDEFG",
]
WARDS = [28] * 6 + [0, None, 1, 7, 100, 12345, -3, 2**31 - 1]
LATITUDES = [
    *map(
        Decimal,
        [
            "36.25",
            "36.123456789",
            "36.3",
            "36.31",
            "30",
            "20",
            "20.000000001",
            "0",
            "-36",
        ],
    ),
    None,
]
LONGITUDES = [
    *map(
        Decimal,
        ["-98.5", "-98.615", "-98.61", "-99.999999999", "-80", "-45", "0", "98.5"],
    ),
    None,
]
JSON_NUMBERS = [
    "0.25",
    "-1.5",
    "0",
    "-0.0",
    "3",
    "1e2",
    "2.5E-3",
    "123456789012345678901234567890123456789012",
]
JSON_NUMBERS += ['"0.5"', '"NaN"', "null", "true", "[1]", '{"a": 1}']
INVALID_JSON_DOCUMENTS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "7",
    '"text"',
    "{'a': 1}",
    '{"a": 1',
] + ["[" * 2000]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    pick = random.Random(seed).choice
    return {
        "crimes": [_random_report(pick) for _ in range(3000)],
        "crime_feed": _random_feed(pick),
        "crime_lines": _lines(pick),
        "weekly_samples": [
            _random_weekly_cell(pick) | {"n_next_noisy": pick([0.1, 2.2, 29.9])}
            for _ in range(300)
        ],
        "weekly_predictions": _random_predictions(pick),
        "model_catalog": [_model(pick, model_id) for model_id in range(1, 81)],
        "forecast_outputs": [_random_forecast(pick) for _ in range(200)],
        "prediction_requests": _requests(pick),
    }


def _random_report(pick) -> dict:
    return {
        "crime_id": pick([1, pick(range(900)), pick(range(900))]),
        "date_text": pick(TIMESTAMP_STRINGS),
        "updated_on": pick(TIMESTAMP_STRINGS),
        "primary_type": pick(CRIME_TYPES),
        "ward": pick(WARDS),
        "block_name": pick(
            ["001XX N ELM ST", " 001xx n elm st", "002XX S OAK AVE", ""]
        ),
        "case_number": pick(["AB1", "ab1 ", "", None]),
        "crime_year": pick([2016, 2018, 999]),
        "latitude": pick(LATITUDES),
        "longitude": pick(LONGITUDES),
    }


def _random_feed(pick) -> list[dict]:
    deliveries = [
        _random_report(pick)
        | {
            "delivery_id": delivery_id,
            "crime_id": pick([1, pick(range(800, 1100)), pick(range(800, 1100))]),
        }
        | {"published_at": datetime(2023, 7, 21) + timedelta(hours=delivery_id)}
        | {
            pick(
                ["date_text", "updated_on", "primary_type", "arrest", *["district"] * 8]
            ): None
        }
        for delivery_id in range(600)
    ]
    return [pick(deliveries) for _ in range(900)]


def _lines(pick) -> list[dict]:
    numbers = [
        "",
        "-1",
        "+1",
        " 1",
        "1.0",
        "1e3",
        "007",
        "2147483648",
        "9223372036854775808",
        "٣",
        "x",
        "0" * 40 + "1",
    ]
    latitudes = [
        "",
        "100",
        "99.9999999996",
        "36.1234567895",
        "-0.5",
        "1e1",
        "NaN",
        "3,5",
        " 36.2",
        "0." + "1" * 60,
    ]
    texts = [
        "",
        " ",
        "a,b",
        'six "6" in',
        '"',
        "a\\",
        'a\\"',
        "#x",
        "é\U0001f6a8",
        "x" * 9000,
        "a\rb",
        "a\0b",
        "null",
    ]
    lines = [make_csv_line(**_random_report(pick)) for _ in range(600)]
    lines += [
        make_csv_line(**{column: value})
        for column in ("crime_id", "beat", "ward")
        for value in numbers
    ]
    lines += [make_csv_line(latitude=value) for value in latitudes]
    lines += [
        make_csv_line(quoting, **{column: value})
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        for column in ("crime_id", "block_name", "location_text")
        for value in texts
    ]
    valid = make_csv_line()
    lines += [
        HEADER,
        "",
        " ",
        ",",
        "," * 21,
        "," * 30_000,
        valid[:-1],
        valid[:40],
        valid + ",",
        valid + ',""',
        '"',
    ]
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text + line_ending}
        for file_name, line_ending in (("a.csv", ""), ("b.csv", "\r"))
        for line_no, text in enumerate([HEADER, *lines], 1)
    ]


def _random_weekly_cell(pick) -> dict:
    return {
        "sample_name": pick(["train", "train", "test", "valid", "Test"]),
        "week_date": pick(
            [
                date(2017, 12, 24),
                date(2018, 10, 14),
                date(2022, 12, 25),
                date(2023, 1, 20),
            ]
        ),
        "ward_text": pick(["01", "1", "28", "100", ""]),
        "primary_type": pick(
            ["THEFT", "theft", "NARCOTICS", "WEAPONS VIOLATION", 'É "x"\\/\t']
        ),
        "n_change": pick([-5, 0, 2]),
        "n_current": pick([0, 1, 41]),
        "n_next": pick([-11, -1, 0, 0, 9, 10, 29, 699, 700]),
    }


def _random_predictions(pick) -> list[dict]:
    values = [None, math.nan, math.inf, -math.inf, 0.0, -0.1, -3.0, 2.5, 29.0, 699.5]
    rows = [
        _random_weekly_cell(pick)
        | {
            "cell_id": cell_id,
            "model_id": pick([1, 1, 1, 2, 3, 999]),
            "prediction": pick(values),
        }
        for cell_id in range(400)
    ]
    rows += [
        {"model_id": 4},
        {"model_id": 4, "sample_name": "train"},
        {"model_id": 5, "prediction": None},
    ]
    return rows + rows[:40]


def _maybe_corrupt_json(pick, document: str) -> str | None:
    variants = [
        f" {document}\n",
        document[:-1],
        document + "x",
        document * 2,
        pick(INVALID_JSON_DOCUMENTS),
    ]
    return pick([document] * 8 + variants)


def _random_json_object(pick, keys: list[str]) -> str:
    return (
        "{"
        + ", ".join(
            f'"{pick([key] * 5 + [key.swapcase()])}": {pick(JSON_NUMBERS)}'
            for key in keys
        )
        + "}"
    )


def _model(pick, model_id: int) -> dict:
    trial = _random_json_object(pick, ["algorithm", "score", "seconds"])
    trials = f"[{trial}, {_random_json_object(pick, ['algorithm', 'score'])}, {pick(JSON_NUMBERS)}, {trial}]"
    columns = pick(
        ['["Ward", "W\\u00e9ek"]', "[]", '["Ward", 1]', '["Ward", null]', '"Ward"']
    )
    metadata = (
        f'{{"optimization_metric": {pick(JSON_NUMBERS)}, "selected_column_names": {columns}, '
        f'"trials": {pick([trials, trials, trials, "[]", trial])}}}'
    )
    scores = _random_json_object(
        pick, ["Ward", "Week", "Year", "N_change", "N_current", "Primary_Type", "Other"]
    )
    features = [
        "intercept",
        "N_change",
        "N_current",
        "Year",
        "Week",
        "Ward",
        "Primary_Type",
        "ward",
        None,
    ]
    categories = [None, "", "2018", "2023", "41", "01", "28", "THEFT"]
    weights = [
        {
            "feature": pick(features),
            "category": pick(categories),
            "weight": pick([0.25, -0.5, 0.125, 1.0, None]),
        }
        for _ in range(60)
    ]
    return {
        "train_table_name": pick(
            [None, "train", "Train", f"table_{model_id}", f"table_{model_id}"]
        ),
        "model_metadata": _maybe_corrupt_json(pick, metadata),
        "model_explanation": _maybe_corrupt_json(
            pick,
            f'{{"permutation_importance": {pick([scores] * 5 + [pick(JSON_NUMBERS)])}}}',
        ),
        "weights": (
            weights if model_id % 2 == 0 else pick([None, [], [None], weights[:3]])
        ),
    }


def _random_forecast(pick) -> dict:
    forecasts = _random_json_object(pick, ["THEFT", "NARCOTICS", "WEAPONS_VIOLATION"])
    return {
        "model_id": pick([1, 1, pick(range(40))]),
        "forecast_date": date(2018, 10, pick([20, 21, 27, 28])),
        "ml_results": _maybe_corrupt_json(
            pick,
            f'{{"THEFT": 9, "predictions": {pick([forecasts] * 5 + [pick(JSON_NUMBERS)])}}}',
        ),
    }


def _requests(pick) -> list[dict]:
    def make_row_input() -> str:
        features = {
            "Year": pick(["2018", 2018, "1999"]),
            "Week": pick(["41", "01", None, ""]),
            pick(["Ward", "Ward", "ward"]): pick(["28", "01", 28]),
            "Primary_Type": pick(["THEFT", "theft", ["THEFT"]]),
            "N_change": pick([-5, 0, 2.5, 1, "1"]),
            "N_current": pick([41, 0, 1e3, 7, None, True]),
        }
        return json.dumps(features, indent=pick([None, 2]))

    requests = [
        {
            "request_id": request_id,
            "received_at": datetime(2023, 8, 1) + timedelta(minutes=17 * request_id),
            "model_handle": pick(
                ["model_2", "model_2", f"model_{pick(range(90))}", "MODEL_2", None]
            ),
            "row_input": _maybe_corrupt_json(pick, make_row_input()),
        }
        for request_id in range(400)
    ]
    return requests + requests[::7] + requests[:1] * 100
