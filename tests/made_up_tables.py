"""Small synthetic datasets for the tests. All records, labels and corrupted lines in them are generated."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_LINE_COLUMNS = {"line_id": _ID, "file_name": _TEXT, "line_text": _TEXT}
COLUMNS = {
    "memberships": {"block_id": _ID, "entity_id": _ID},
    "membership_changes": {
        "change_id": _ID,
        "block_id": _ID,
        "entity_id": _ID,
        "change_kind": _TEXT,
        "changed_at": _TIME,
        "received_at": _TIME,
    },
    "block_lines": _LINE_COLUMNS,
    "index_lines": _LINE_COLUMNS,
    "enriched_lines": _LINE_COLUMNS,
    "neighbor_lines": _LINE_COLUMNS,
    "entity_profiles": {
        "entity_id": _ID,
        "source_name": _TEXT,
        "attrs": pa.list_(pa.struct({"attr_name": _TEXT, "attr_value": _TEXT})),
    },
    "match_labels": {
        "label_id": _ID,
        "left_id": _ID,
        "right_id": _ID,
        "is_match": pa.bool_(),
    },
    "run_settings": {
        "run_name": _TEXT,
        "line_no": _ID,
        "prop_name": _TEXT,
        "prop_value": _TEXT,
    },
    "documents": {"doc_id": _ID, "text": _TEXT},
}

HUB_ENTITY_ID = 33
MAX_FILE_ID = 10**18 - 1
FILE_ENTITY_IDS = [*range(70), 5_000_000_001, MAX_FILE_ID]
ENTITY_IDS = [*FILE_ENTITY_IDS, -5, -(2**63), 2**63 - 1]

# Daylight saving time starts in New York at this timestamp, so the following local hour does not exist.
FIRST_CHANGE_TIME = datetime(2025, 3, 9, 2, 0)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(COLUMNS[table], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table])), path)


def write_empty_tables(data_dir: Path) -> str:
    for table in COLUMNS:
        write_rows(data_dir / f"{table}.parquet", table, [])
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write tables with nulls, duplicates, extreme ids, a hub entity, skewed blocks and corrupted lines."""
    rng = random.Random(seed)
    blocks = make_random_blocks(rng, ENTITY_IDS)
    tables = {
        "memberships": make_membership_rows(rng, blocks),
        "membership_changes": make_change_rows(rng, blocks),
        "block_lines": _make_archive_rows(rng, _make_block_lines(rng)),
        "index_lines": _make_archive_rows(
            rng,
            [
                _make_index_record(rng, entity)
                for entity in rng.choices(FILE_ENTITY_IDS, k=90)
            ],
        ),
        "enriched_lines": _make_archive_rows(rng, _make_enriched_lines(rng)),
        "neighbor_lines": _make_archive_rows(
            rng, [_make_neighbor_line(rng) for _ in range(150)]
        ),
        "entity_profiles": _make_profiles(rng),
        "match_labels": _make_labels(rng, blocks),
        "run_settings": _make_run_settings(),
        "documents": [
            (1, None),
            (2, ""),
            *((doc_id, _make_text(rng, 6, 60)) for doc_id in range(3, 50)),
        ],
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def make_random_blocks(rng: random.Random, entities: list[int]) -> dict[int, set[int]]:
    sizes = (
        [1] * 8
        + [2] * 40
        + [3] * 14
        + [4, 4, 4, 5, 7, 9, 10, 11, 17, 21, 30, len(entities) - 4]
    )
    members = [set(rng.sample(entities, size)) for size in sizes]
    members += [{HUB_ENTITY_ID, other} for other in rng.sample(entities, 25)]
    members += (
        rng.sample(members[8:48], 8) + [members[50]] * 2 + [members[len(sizes) - 3]]
    )
    return dict(
        zip(
            rng.sample([*range(200), 6_000_000_000, MAX_FILE_ID], len(members)), members
        )
    )


def make_membership_rows(
    rng: random.Random, blocks: dict[int, set[int]]
) -> list[tuple]:
    rows = [
        (block_id, entity) for block_id, members in blocks.items() for entity in members
    ]
    return (
        rows
        + rng.sample(rows, 20)
        + [rows[10]] * 30
        + [(None, 900), (901, None), (None, None)]
    )


def make_change_rows(rng: random.Random, blocks: dict[int, set[int]]) -> list[tuple]:
    existing = [
        (block_id, entity) for block_id, members in blocks.items() for entity in members
    ]
    new = [
        (
            rng.choice([*blocks, 300, 301]),
            rng.choice([*ENTITY_IDS[:20], *range(500, 510)]),
        )
        for _ in range(40)
    ]
    changes = []
    for block_id, entity in rng.choices(rng.sample(existing, 40) + new, k=150):
        changed_at = FIRST_CHANGE_TIME + timedelta(
            days=rng.randrange(4), hours=rng.choice([0, 21])
        )
        changes.append((block_id, entity, rng.choice(["add", "remove"]), changed_at))
    changes += [
        (302, entity, "add", FIRST_CHANGE_TIME + timedelta(minutes=5 * entity))
        for entity in range(13)
    ]
    changes += [
        (1, 1, kind, FIRST_CHANGE_TIME + timedelta(days=9))
        for kind in ("touch", "", "ADD", None)
    ]
    changes += [
        (None, 1, "add", FIRST_CHANGE_TIME),
        (1, None, "add", FIRST_CHANGE_TIME),
        (1, 1, "add", None),
    ]
    change_ids = rng.sample(range(1000), len(changes))
    rows = [
        (id_, *change, FIRST_CHANGE_TIME + timedelta(days=id_ % 2))
        for id_, change in zip(change_ids, changes)
    ]
    return rows + rng.sample(rows, 15)


def _make_archive_rows(rng: random.Random, lines: list[str]) -> list[tuple]:
    valid_line = lines[0]
    corrupted = [
        f"{valid_line}\n",
        f"{valid_line}\r{lines[1]}",
        f"\N{BYTE ORDER MARK}{valid_line}",
        f" {valid_line}",
        f"{valid_line},",
        f"{valid_line}\t",
        valid_line[: valid_line.index(",") + 1] if "," in valid_line else "7",
        next(line for line in lines if "7" in line).replace(
            "7", "\N{ARABIC-INDIC DIGIT SEVEN}"
        ),
        next(line for line in lines if "4" in line).replace("4", "4" * 19),
        "block entities",
        "\t",
    ]
    clean_rows = [
        (rng.choice(["a.txt", "A.txt"]), line)
        for line in [*lines, *lines[:5], None, "", "   "]
    ]
    return [
        (line_id, *line)
        for line_id, line in enumerate(
            [*clean_rows, *(("b.txt", line) for line in corrupted)]
        )
    ]


def _make_block_lines(rng: random.Random) -> list[str]:
    lines = []
    for block_id, members in make_random_blocks(rng, FILE_ENTITY_IDS).items():
        padded_ids = [f"{entity:0{rng.choice([1, 3])}}" for entity in members]
        halves = [
            padded_ids[: len(padded_ids) // 2 + 1],
            padded_ids[len(padded_ids) // 2 :] + padded_ids[-1:],
        ]
        for part in halves if rng.random() < 0.3 else [padded_ids]:
            lines.append(f"{block_id} {','.join(part)}" + rng.choice(["", "  "]))
    return lines


def _make_index_record(rng: random.Random, entity: int, *items: tuple[int, int]) -> str:
    random_items = [
        (rng.randrange(25), rng.choice([0, 1, 1, 3, 6, 10]))
        for _ in range(rng.randint(1, 3))
    ]
    return (
        f"({entity},"
        + "#".join(
            f"({block:02},{cardinality})"
            for block, cardinality in [*random_items, *items]
        )
        + ")"
    )


def _make_enriched_lines(rng: random.Random) -> list[str]:
    lines = []
    for block_id, members in make_random_blocks(rng, FILE_ENTITY_IDS).items():
        cardinality = rng.choice(
            [0, 1, 1, 2, 3, 17, 34, 51, MAX_FILE_ID - 1, MAX_FILE_ID]
        )
        records = [
            _make_index_record(
                rng, entity, *[(block_id, cardinality)][: rng.randint(0, 3)]
            )
            for entity in members
        ]
        for part in (records[:3], records[2:]):
            lines += [f"({block_id},{'||'.join(part)})"] if part else []
    return lines


def _make_neighbor_line(rng: random.Random) -> str:
    weights = rng.choices(
        ["1.0", "2.0", "0.0", "8.5E-4", "1.25E10", "00.50"], k=rng.randint(1, 3)
    )
    neighbors = ",".join(
        f"({rng.choice([HUB_ENTITY_ID, *FILE_ENTITY_IDS[::3]])},{weight}))"
        for weight in weights
    )
    return f"(({rng.choice(FILE_ENTITY_IDS)},{neighbors})"


def _make_text(rng: random.Random, max_words: int, vocab_size: int) -> str:
    edge_cases = [
        "Caf\N{LATIN SMALL LETTER E WITH ACUTE}s",
        "\N{KELVIN SIGN}ey",
        "key",
        "THE",
        "the",
        "a_b",
        "1986",
    ]
    words = rng.choices(
        [*edge_cases, *(f"Word{number}" for number in range(vocab_size))],
        k=rng.randint(1, max_words),
    )
    return rng.choice([" ", ", ", "\N{NO-BREAK SPACE}", "\n"]).join(words)


def _make_profiles(rng: random.Random) -> list[tuple]:
    names = [_make_text(rng, 4, 80) for _ in range(25)]
    rows = [
        (800, "crawl", None),
        (1, "crawl", []),
        (2, None, [None, {"attr_name": None, "attr_value": None}]),
    ]
    for entity in [*ENTITY_IDS[5:], 801]:
        values = [
            ("name", rng.choice(names)),
            (rng.choice(["town", "place", "", None]), _make_text(rng, 1, 3)),
        ]
        values += [
            values[0],
            (
                "note",
                rng.choice(["", None, "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"]),
            ),
        ]
        attrs = [{"attr_name": name, "attr_value": value} for name, value in values]
        rows.append(
            (
                entity,
                rng.choice(["crawl", "crawl", "Crawl", "ledger", "unknown", None]),
                attrs,
            )
        )
    return rows + rows[:10]


def _make_labels(rng: random.Random, blocks: dict[int, set[int]]) -> list[tuple]:
    pairs = [
        rng.sample(sorted(members), 2)
        for members in blocks.values()
        if len(members) > 1
    ]
    pairs += [rng.sample([*ENTITY_IDS, 700, 701], 2) for _ in range(40)] + [
        [3, 3],
        [None, 3],
        [4, None],
    ]
    pairs += [pair[::-1] for pair in pairs[:20]]
    return [
        (label_id, *pair, rng.choice([True, True, False, False, None]))
        for label_id, pair in enumerate(pairs)
    ]


def _make_run_settings() -> list[tuple]:
    runs = {
        "../odd name": [
            ("filtering", "maybe"),
            ("cardinality.threshold", "03"),
            ("filtering", "FALSE"),
        ],
        "": [
            ("filtering", "True"),
            ("cardinality.threshold", "999999999"),
            (None, "1"),
        ],
        "cleared": [
            ("filtering", "true"),
            ("cardinality.threshold", "2"),
            ("filtering", None),
        ],
        "padded": [("filtering", "true"), ("cardinality.threshold", "2\n")],
        "misspelled": [("Filtering", "true"), ("cardinality.threshold", "2")],
        "zero": [("filtering", "true"), ("cardinality.threshold", "000")],
    }
    return [
        (name, line_no, *line)
        for name, lines in runs.items()
        for line_no, line in enumerate(lines)
    ]
