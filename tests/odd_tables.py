"""Small edge-case tables with many nulls, ties, duplicates and malformed records.

All posts, files, runs and responses are synthetic test data. Any corruption is intentional.
"""

import json
import math
import random
import shutil
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

LARGE_INT = 2**40
START_TIME = datetime(2023, 3, 10)
NAN, INF = math.nan, math.inf

LATIN_TEXTS = [
    *(
        "",
        " ",
        "NA",
        "null",
        "  outer  and  doubled  ",
        "tab\tand\nbreaks\r\nof\rall kinds\n\n",
    ),
    *(
        '"',
        '""',
        'she said "no", twice',
        "back\\slash\\",
        '\\"',
        "#hash",
        "nul\x00byte",
        "cafÃ© café",
    ),
    *(
        "<s> <mask> </s><pad>",
        "don't DON'T it's 'll",
        "@user http://a.example www.b wwwc OK",
        "a \n b",
    ),
    *("x\x1c\x1d y\x85\x85z \xa0w", "&quot;1234&amp;5", "pa dai " * 300),
]
TEXTS = [
    None,
    *LATIN_TEXTS,
    "ΟΔΟΣ Σ ΑΣ. İSTANBUL ẞ",
    "e\u0301 😀👍🏽 日本語 ½²",
    "a\u2028\u3000b \u200b\ufeff",
]
DATES = [
    *(f"Fri Mar {day} 09:15:02 PDT 2023" for day in range(10, 20)),
    *(
        None,
        "Fri Apr 07 13",
        "Thu Feb 30 09:15:02 PDT 2023",
        "Fri MAR 10 09:15:02 PDT 2023",
    ),
    *(
        "Fri Mar 1 09:15:02 PDT 2023",
        "Fri  Mar 10 09:15:02 PDT 2023",
        "Fri Mar 10 09:15:02 PDT 2023\n",
    ),
]
MALFORMED_CSV_LINES = [
    *(
        "sentiment,ids,date,flag,user,text",
        "",
        " ",
        '""',
        "0,1,too,few",
        "0,1,far,too,many,for,this",
    ),
    *(
        f"{number},1,d,f,u,t"
        for number in ("4.5", " 4", "2147483648", "-2147483648", "²", '"4\n"')
    ),
    *(
        f"4,{number},d,f,u,t"
        for number in ("9223372036854775808", "9223372036854775807", "6E10", "007")
    ),
    ",,,,,",
]


def _random_timestamp(rng, n_steps=6):
    """Sample from a small set of timestamps so ties are common. The range spans a daylight saving time change."""
    return START_TIME + timedelta(
        hours=10 * rng.randrange(n_steps), microseconds=rng.choice([0, 0, 1, 250_000])
    )


def _shuffle_with_duplicates(rng, records):
    return rng.sample(records, len(records)) + rng.choices(records, k=len(records) // 5)


def posts(rng):
    for n in range(330):
        yield {
            "row_id": -LARGE_INT + n if n < 5 else LARGE_INT + n**3,
            "sentiment": rng.choice([0, 0, 0, 4, 4, 4, 2, 3, None]),
            "ids": rng.choice([None, rng.randrange(200)]),
            "date_text": rng.choice(DATES),
            "flag": rng.choice(["UNSET", "", None]),
            "user_name": rng.choice(
                ["busy", "busy", "Busy", "", None, f"user{n % 40}"]
            ),
            "text": TEXTS[n % len(TEXTS)],
        }


def csv_files(rng):
    def quote_field(value, always_quote):
        return (
            '"' + value.replace('"', '""') + '"'
            if always_quote or set(value) & set('",\r\n')
            else value
        )

    for n, size in enumerate([0, 1, 3, 40, 1200]):
        records = [
            (rng.choice(["0", "4", "2", ""]), str(post_id), "date", "", "user", text)
            for post_id, text in enumerate(rng.choices(LATIN_TEXTS[:-1], k=size))
        ]
        lines = [
            ",".join(quote_field(value, n % 2) for value in record)
            for record in records
        ]
        lines += MALFORMED_CSV_LINES * (size > 3)
        content = "".join(
            line + rng.choice(["\n", "\r\n"]) for line in rng.sample(lines, len(lines))
        )
        content = content.rstrip("\r\n") if n % 2 else content
        yield {
            "file_id": [7, -2, 100, 9, LARGE_INT][n],
            "file_name": "../same.csv",
            "arrived_at": START_TIME,
            "file_bytes": content.encode("latin-1"),
        }


def live_posts(rng):
    records = [
        {
            "post_id": LARGE_INT + n,
            "created_at": None if n % 9 == 0 else _random_timestamp(rng),
            "received_at": START_TIME,
            "user_name": None,
            "text": TEXTS[n % len(TEXTS)],
        }
        for n in range(80)
    ]
    return _shuffle_with_duplicates(rng, records)


def annotations(rng):
    for n in range(120):
        yield {
            "annotation_id": 2**60 + n,
            "post_id": LARGE_INT + rng.choice([1, rng.randrange(100)]),
            "sentiment": rng.choice([0, 2, 4, None]),
            "annotated_at": _random_timestamp(rng),
        }


def masked_blocks(rng):
    for n in range(90):
        split = ("train", "train", "val", "test")[n % 4]
        token_ids = rng.choices(
            [0, 2, 3, 300, 300, 300, 301, 302, *range(400, 420)], k=128
        )
        for epoch in (
            [0] if split == "test" else rng.sample(range(split == "train", 5), 4)
        ):
            mask = [
                n % 7 != 0 and token > 3 and rng.random() < 0.2 for token in token_ids
            ]
            input_ids = [
                rng.choice([8191, 8191, 1, 301, t]) if is_masked else t
                for t, is_masked in zip(token_ids, mask)
            ]
            yield {
                "block_id": LARGE_INT + n**2,
                "split": split,
                "epoch": epoch,
                "input_ids": input_ids,
                "attention_mask": [1] * 128,
                "labels": [
                    token if is_masked else -100
                    for token, is_masked in zip(token_ids, mask)
                ],
            }


def runs(rng):
    model_names = ["main", "main", "main", "Main", "", "a/b=c %20 *"]
    for n in range(70):
        params = {
            "batch_size": rng.choice([32, 32, None]),
            "epochs": rng.choice([1, 5, None]),
            "learning_rate": rng.choice([5e-5, 5e-5, None]),
            "optimizer_name": rng.choice(["Adam", "Adam", "adam", None]),
            "dataset": rng.choice(["v1", "v1", "v1", None]),
        }
        yield {
            "run_key": LARGE_INT + n,
            "run_id": "same",
            "stage": ("mlm", "clf")[n % 2],
            "model": rng.choice(model_names),
            "base_model": rng.choice([*model_names, None, "unknown"]),
            "started_at": _random_timestamp(rng),
            "params": None if n % 11 == 0 else params,
        }


def metric_points(rng):
    tags = [
        f"{metric}/{split}"
        for metric in ("Loss", "Accuracy")
        for split in ("train", "val", "train_steps")
    ]
    records = []
    for _ in range(1800):
        run = rng.choice([0, rng.randrange(3, 75), rng.randrange(3, 75)])
        test_tags = ["hparam/test_loss", "hparam/test_acc"] * (run % 5 != 4)
        records.append(
            {
                "run_key": LARGE_INT + run,
                "tag": rng.choice([*tags, *test_tags, "loss/val"]),
                "step": rng.randrange(4),
                "metric_value": rng.choice(
                    [NAN, INF, -INF, 0.0, 2.0, 2.0, *range(1, 9)]
                ),
                "wall_time": _random_timestamp(rng),
            }
        )
    return [
        {"point_id": 2**60 + 3 * n} | point
        for n, point in enumerate(_shuffle_with_duplicates(rng, records))
    ]


def batch_log(rng):
    records = [
        {
            "run_key": LARGE_INT + run,
            "epoch": epoch,
            "split": split,
            "batch_no": batch_no,
            "loss": (
                rng.choice([None, None, None, NAN, INF, 9000.0])
                if rng.random() < 0.2
                else rng.random()
            ),
            "n_correct": rng.choice([None, 0, 3]) if run % 2 else None,
            "n": rng.choice([0, 5, 32, 32]),
            "ts": _random_timestamp(rng, 12),
        }
        for run in (0, 1, 2, 3, 4, 5, 6, 7, 99)
        for epoch in range(3)
        for split in ("train", "val", "test")
        for batch_no in rng.sample(
            [0, 1, 4999, 5000, 5001, 10000, 15000, 15007], rng.choice([0, 1, 6, 8])
        )
    ]
    return _shuffle_with_duplicates(rng, records)


def eval_logits(rng):
    invalid_logits = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [NAN, 0.0],
        [0.0, INF],
        [INF, INF],
    ]
    records = []
    for run, size in enumerate([1, 2, 6, 90]):
        for epoch, split in [(0, "val"), (1, "val"), (3, "val"), (1, "test")]:
            for n in range(size):
                logits = rng.choices([0.0, -0.0, 0.5, 1.25, 1000.0, -1000.0], k=2)
                records.append(
                    {
                        "run_key": LARGE_INT + run,
                        "epoch": epoch,
                        "split": split,
                        "batch_no": n // 16 * 3,
                        "row_id": LARGE_INT + n**3,
                        "logits": (
                            rng.choice(invalid_logits) if rng.random() < 0.2 else logits
                        ),
                        "label": rng.choice([0, 0, 0, 1, 1, 1, 2, None]),
                    }
                )
    return _shuffle_with_duplicates(rng, records)


def index_payloads(rng):
    dates = [f"{day:02d}-03-2023" for day in range(6, 24)]
    invalid_dates = [
        None,
        "31-02-2023",
        "1-03-2023",
        "2023/03/10",
        " 10-03-2023",
        "10-03-2023\n",
    ]
    values = [
        "0",
        "41",
        "100",
        "007",
        55,
        "101",
        "9" * 30,
        "-1",
        "4.5",
        " 41",
        "41\n",
        "٤١",
        "",
        None,
    ]

    def make_response():
        records = [
            {
                "value": rng.choice(values),
                "timestamp": rng.choice(dates + invalid_dates),
                "extra": [1],
            }
            | rng.choice(
                [{}, {"value_classification": " Fear"}, {"value_classification": None}]
            )
            for _ in range(rng.randrange(25))
        ]
        records += rng.choices(
            [None, 5, "", [], [{"value": "9"}], {}], k=rng.randrange(3)
        )
        return json.dumps(
            {"name": "mood", "data": rng.sample(records, len(records)), "metadata": {}}
        )

    bodies = [make_response() for _ in range(30)]
    bodies += [
        None,
        "",
        "null",
        "<html>502</html>",
        "{}",
        '{"data": null}',
        '{"data": {"value": "1"}}',
    ]
    bodies += [
        make_response()[:-1],
        make_response() + "}",
        make_response() + "]",
        make_response() * 2,
        f"[{make_response()}]",
    ]
    bodies += [
        f"{make_response()},{make_response()}",
        make_response().replace('"', "'"),
        f" \n{make_response()}\n",
    ]
    for n, body in enumerate(bodies):
        yield {
            "fetch_id": LARGE_INT + n,
            "fetched_at": _random_timestamp(rng),
            "payload": body,
        }


def documents(rng):
    for n in range(60):
        text = (
            None
            if n % 13 == 0
            else "\n".join(rng.choices(TEXTS[1:], k=rng.choice([1, 3, 30])))
        )
        yield {
            "doc_id": LARGE_INT - 7 * n,
            "text": text,
            "lang": rng.choice(["en", "en", "EN", "", None]),
        }


def embeddings(rng):
    valid = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(20)]
    invalid = [
        None,
        [],
        valid[0][:63],
        [*valid[0], 0.0],
        *([value, *valid[0][1:]] for value in (None, NAN, INF)),
    ]
    return [
        {"vec_id": n, "embedding": vector}
        for n, vector in enumerate(rng.sample(valid + invalid, 27))
    ]


TABLE_GENERATORS = [
    *(
        posts,
        csv_files,
        live_posts,
        annotations,
        masked_blocks,
        runs,
        metric_points,
        batch_log,
    ),
    *(eval_logits, index_payloads, documents, embeddings),
]


def write_all_tables(output_dir, model_dir, empty=False):
    """Write all tables to ``output_dir`` using the schemas in ``model_dir``, and copy the saved model there."""
    for generator in TABLE_GENERATORS:
        file_name = f"{generator.__name__}.parquet"
        records = [] if empty else list(generator(random.Random(file_name)))
        pq.write_table(
            pa.Table.from_pylist(records, pq.read_schema(f"{model_dir}/{file_name}")),
            output_dir / file_name,
        )
    for file_name in ("bpe_vocab.parquet", "model_weights.parquet"):
        shutil.copyfile(f"{model_dir}/{file_name}", output_dir / file_name)
    return str(output_dir)
