"""Edge-case rows to append to the test tables. All are synthetic, including the malformed texts and chat turns."""

from __future__ import annotations

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# IDs this large lose precision if they are ever cast to double.
FIRST_ID = 2**53 + 1

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " wide spaces　",
    "line\r\nbreaks\rof\nall kinds\n",
    '"quoted", and; \t"separated" \\',
    '\\"',
    "null",
    "NaN",
    "ȘȚ 🔥 é́... #one! Two?  three.",
]


def _overrides_for(column: str, values: list, **shared_overrides) -> list[dict]:
    return [{column: value, **shared_overrides} for value in values]


def _in_all_splits(overrides: list[dict]) -> list[dict]:
    return [
        {**override, "split": split}
        for override in overrides
        for split in ("train", "valid", "test")
    ]


_NOT_FINITE = [None, nan, inf, -inf]
_EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 32,
    [1.0] * 31,
    [1.0] * 33,
    *([value] + [1.0] * 31 for value in _NOT_FINITE),
]
_UNKNOWN_SPLIT_OVERRIDES = _overrides_for("split", ["Train", "", "a/b=c"])
_MEASUREMENT_COLUMNS = (
    "temp_c",
    "humidity",
    "gas_raw",
    "smoke_ppm",
    "co_ppm",
    "flame_ir",
    "pressure_hpa",
    "vibration",
)
_BOX = "[10, 10, 50, 50]"
_ONE_BOX = {"pred_boxes": f"[{_BOX}]", "pred_scores": "[0.42]"}

# Each override is applied to a copy of one of the table's first rows, and the copy gets a new ID.
EDGE_CASE_OVERRIDES = {
    "vehicle_positions": [
        *_overrides_for("speed_kmh", [*_NOT_FINITE, -0.0, -3.5]),
        *_overrides_for("latitude", _NOT_FINITE),
        {"vehicle_type": None, "recorded_at": None},
        # The hour skipped by DST in New York, a gap of exactly two hours, and a gap one microsecond longer.
        *_overrides_for(
            "recorded_at",
            [datetime(2025, 3, 9, hour, 30) for hour in (0, 2, 2, 4)],
            vehicle_id=-1,
        ),
        {"recorded_at": datetime(2025, 3, 9, 6, 30, 0, 1), "vehicle_id": -1},
    ],
    "bank_contacts": [
        *_in_all_splits(
            _overrides_for("balance", [None, nan, -0.0])
            + _overrides_for("job", EDGE_CASE_TEXTS)
        ),
        *_in_all_splits(
            _overrides_for("lead_score", [nan, 0.0, 1.0, 0.29, 0.57, 1.5])
            + [{"deposit": 2}]
        ),
        *_overrides_for(
            "call_time", ["00:00", "23:59", "24:00", "10:30\n", "١٠:٣٠"], duration_s=60
        ),
        {
            "call_time": "00:01",
            "duration_s": -121,
            "campaign_calls": None,
            "earlier_calls": None,
        },
        *_UNKNOWN_SPLIT_OVERRIDES,
    ],
    "car_listings": [
        *_in_all_splits(
            _overrides_for("price", _NOT_FINITE)
            + _overrides_for("guide_price", [*_NOT_FINITE, -5.0])
        ),
        *(
            {"title": text, "place": text, "fuel_type": text, "extras": text}
            for text in EDGE_CASE_TEXTS
        ),
        *_overrides_for(
            "engine_size", ["1,6L\n", "1.6L", "10,0L", ""], mot_till="13/20255"
        ),
        {
            "mileage_km": 0,
            "guide_price": 3e12,
            "price": None,
            "extras": "Alarm,Alarm , ,Camera",
        },
        *_UNKNOWN_SPLIT_OVERRIDES,
    ],
    "sensor_readings": [
        *_in_all_splits(
            [
                dict.fromkeys(
                    (*_MEASUREMENT_COLUMNS, "sensor_x", "anomaly_score"), value
                )
                for value in _NOT_FINITE
            ]
        ),
        *_overrides_for("temp_c", [0.0, -0.0]),
        *_overrides_for(
            "logged_at",
            ["2025-03-09 02:30:00", "2025-02-29 10:00:00", "2025-3-01 10:00:00"],
        ),
        *_overrides_for("logged_at", ["2025-03-01 24:00:00", "2024-02-29 23:59:59"]),
        *_overrides_for(
            "logged_at",
            ["2025-03-01T10:00:00", "2025-03-01 10:00:00\n", "2025-03-01 10:00:60"],
        ),
        *(
            {"alert_title": text, "system_log": text, "resonance_str": text}
            for text in EDGE_CASE_TEXTS
        ),
        {
            "alert_title": "srv_1 SRV_2",
            "system_log": "a] [b [c] D] [e\n",
            "resonance_str": "errzrrecho🔥 nul",
        },
        *_overrides_for(
            "control_program",
            [
                "",
                ";;OP1;",
                "OP1 1234567890;OP1 -0 007\t2",
                "op1 1; OP_1 +1;OP",
                "OP2 1",
            ],
        ),
        {"hazard": "All", "panel_state": "fire", "failure": 3},
        *_UNKNOWN_SPLIT_OVERRIDES,
    ],
    "clip_frames": _in_all_splits(
        _overrides_for("hand_z", _NOT_FINITE) + _overrides_for("hand_x", _NOT_FINITE)
    ),
    "word_readings": [
        *_overrides_for("word", [*EDGE_CASE_TEXTS, "!", "a!", "Î!!", "x" * 48, "www"]),
        *_overrides_for("word_id", ["", "1_2", "a_1_1234567890", "a_1_2\n", "_1"]),
        *_in_all_splits(_overrides_for("reading_ms", _NOT_FINITE)),
        *_overrides_for(
            "text_name",
            [
                "",
                "a/b c%20+é_007",
                "..",
                "_hidden",
                "news_1234567890123456789",
                "NEWS_1",
                "*",
            ],
        ),
    ],
    "posts": [
        *_in_all_splits(_overrides_for("embedding", _EDGE_CASE_VECTORS)),
        *_in_all_splits([{"title": text, "body": text} for text in EDGE_CASE_TEXTS]),
        {
            "body": "Answer: E Answer:\n\tC (1,2) (-3,  4) ( 5,6) (1234567890123456789,1) 🍰👀",
            "author_id": None,
        },
        {"title": None, "author_id": -1},
        *_UNKNOWN_SPLIT_OVERRIDES,
    ],
    "post_pairs": [
        *_in_all_splits(
            _overrides_for("relevance", [None, "", "Relevant"])
            + _overrides_for("right_post_id", [-1, FIRST_ID])
        ),
        *_UNKNOWN_SPLIT_OVERRIDES,
    ],
    "search_queries": [
        *_in_all_splits(_overrides_for("embedding", _EDGE_CASE_VECTORS)),
        *_overrides_for("embedding", [[-1e-9, 2.5e10] * 16]),
        *_overrides_for(
            "query_text", [*EDGE_CASE_TEXTS, "ZERO, zero; Seven", "one 2", "twenty-one"]
        ),
        *_overrides_for("query_language", [None, "unknown", "All"], split="valid"),
    ],
    "image_detections": [
        *_in_all_splits(
            [
                {
                    "pred_boxes": "[]",
                    "pred_scores": " [ ] ",
                    "pred_labels": "[]",
                    "gt_boxes": "[]",
                }
            ]
        ),
        *_overrides_for(
            "pred_boxes",
            [None, "", f"[{_BOX}] x", "[[1, 2, 3]]", '[["1", 2, 3, 4]]', "[null]"],
            pred_scores="[1]",
        ),
        *_overrides_for(
            "pred_scores",
            ["[0.99]", "[1e0, 0.99]", "[0, -1]", "[NaN, 1]"],
            pred_boxes=f"[{_BOX}, {_BOX}]",
        ),
        *_overrides_for(
            "pred_labels", ["[1]", "[1.0]", "[901]", "[902]", "[903]"], **_ONE_BOX
        ),
        *_overrides_for(
            "annotation",
            ['[{"category_id": 901}, {"category_id": "902"}, {}]'],
            split="train",
        ),
        *_overrides_for(
            "annotation",
            ['[{"category_id": 903}, 1]', '{"category_id": 903}'],
            split="train",
        ),
        {"annotation": '[{"category_id": 903}]]', "split": "train"},
    ],
    "format_samples": [
        *({"model_text": text, "target_text": text} for text in EDGE_CASE_TEXTS),
        {"prompt_text": "🔥" * 1100},
        *_overrides_for(
            "model_text",
            ["a<|assistant|>b<|user|>c", " the abuser}"],
            format_name="json",
        ),
        *_overrides_for(
            "field_json",
            ["{}", "[1]", '{"age": null}', '{"age": 1.50, "name": "7"}', "broken"],
        ),
    ],
    "state_transitions": [
        *_overrides_for("reward", _NOT_FINITE),
        {"next_state": None},
        {"next_state": -1},
    ],
    "channel_readings": _overrides_for("x1", _NOT_FINITE),
    "documents": [
        *_overrides_for("text", EDGE_CASE_TEXTS),
        *_overrides_for("source", [None, "", "short"], text="Only a_b few words"),
    ],
    "embeddings": _overrides_for(
        "embedding",
        [*_EDGE_CASE_VECTORS, [1.0] * 15, [600.0, -600.0] * 8, [1.0] * 16 + [nan]],
    ),
    "orders": [
        {"o_custkey": None},
        {"o_orderdate": None},
        *_overrides_for("o_totalprice", [None, nan, inf, inf]),
    ],
}


def write_with_edge_case_rows(source: str, target: Path) -> None:
    """Copy the tables from source to target, appending each table's edge-case rows."""
    for name, overrides in EDGE_CASE_OVERRIDES.items():
        table = pq.read_table(f"{source}/{name}.parquet")
        base_rows = table.slice(0, len(overrides)).to_pylist()
        id_column = table.column_names[0]
        edge_case_rows = [
            {**row, **override, id_column: FIRST_ID + index}
            for index, (row, override) in enumerate(zip(base_rows, overrides))
        ]
        pq.write_table(
            pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
            ),
            target / f"{name}.parquet",
        )
