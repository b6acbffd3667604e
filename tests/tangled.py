"""Small synthetic input tables designed to trigger key collisions and other edge cases.

Values are sampled from small pools, producing duplicate IDs, conflicting mention rows, a NIL entity with its
own names and features, and mention IDs that collide with another mention's composite mention/query ID.
The tables also contain nulls, whitespace padding and unusual text throughout.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

STATES = ["Ohra", "Tesk", "New Vale"]
NAMES = [
    *STATES,
    *(
        f"{first} {last}"
        for first in ("Ann", "Bo", "Élo")
        for last in ("Marsh", "Quill", "McVarn")
    ),
    *(f"{town}, {state}" for town in ("Ohra", "Pell") for state in STATES),
    *(
        "Pell",
        "Marsh",
        "Quill",
        "AM",
        "BQ",
        "A, B, C",
        "Pell,",
        "B, C",
        "",
        "NIL0000",
        "İzmar",
        "ΟΔΟΣ",
        "a😀b c😀d",
    ),
]
MISSPELLINGS = [
    *(
        "ann marsh",
        "ANN MARSH",
        "Marsh Ann",
        "Dr Ann Marsh",
        "Ann Mars",
        "Ann Marsch",
        "Bo\u00a0Quill",
        "Bo\tQuill",
    ),
    *(
        "E\u0301lo Quill",
        "marsh",
        "Cy Nobody",
        "cy nobody",
        "Nobody",
        "\t",
        '"Pell"',
        "a\\nb",
        "a😀b c😁d",
        "x\ny",
    ),
]
FINE_TYPES = [
    *["/location/citytown"] * 3,
    *(
        "/internet/social_network_user",
        "/time/event",
        "/people/family_name",
        "/base/givennames/given_name",
    ),
    *("/base/wfilmbase/film", "/people/person"),
]
TYPES = ["PERSON", "PERSON", "LOCATION", "ORGANIZATION", "MISC", "person", "OTHER", ""]
ENTITY_IDS = [*(f"/e/{number}" for number in range(28)), "NIL0000", "é", "Z"]
EXTERNAL_IDS = [
    *(f"E{number}" for number in range(22)),
    'E"1",b',
    "E 2",
    "NIL",
    "xNIL",
    "E\\3",
    "",
]
QUERY_IDS = [*(f"EL{number}" for number in range(1, 70)), "EL03", "EL1#EL2", ""]
MIDS = [*(f"M{number}" for number in range(260)), "M1#EL1", "M2#EL2", "M3#", ""]
DOC_IDS = [*(f"d{number}" for number in range(14)), ""]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def add_noise(value: str | None) -> str | None:
        return (
            None
            if value is None
            else rng.choices([value, f" {value}", f"{value}  ", None], [88, 4, 4, 4])[0]
        )

    def corrupt_rows(rows: list[tuple]) -> list[tuple]:
        rows = [
            tuple(
                add_noise(value) if isinstance(value, str) else value for value in row
            )
            for row in rows
        ]
        return rows + rng.sample(rows, len(rows) // 20)

    def make_timestamp() -> datetime | None:
        return (
            None
            if rng.random() < 0.05
            else datetime(2024, 2, 15, tzinfo=UTC) + timedelta(hours=rng.randrange(600))
        )

    texts = NAMES * 2 + STATES * 3 + MISSPELLINGS
    base_mentions = [
        (mid, f"S{rng.randrange(3)}", choice(DOC_IDS), choice(texts))
        for mid in MIDS + rng.sample(MIDS, 50)
    ]
    doc_id_formats = ["DOC_{}.sgm", "DOC_{}.sgm", "{}", "DOC_DOC_{} .sgm.sgm"]
    mention = [
        (mid, sentence, choice(doc_id_formats).format(doc), text, make_timestamp())
        for mid, sentence, doc, text in base_mentions
    ]

    query_mentions = dict(
        zip(
            QUERY_IDS,
            [*base_mentions[1:3], *rng.choices(base_mentions, k=len(QUERY_IDS))],
        )
    )
    asquery = [
        (mid, query, choice([text, text, choice(texts)]))
        for query, (mid, _, _, text) in query_mentions.items()
    ]
    asquery += [
        (candidate[0], query, candidate[3])
        for query, target in query_mentions.items()
        for candidate in base_mentions
        if candidate[2:] == target[2:]
    ]
    asquery += [
        ("M1#EL1", "EL2", "Pell"),
        ("M1", "EL1#EL2", "Ohra"),
        ("M3", "", "Tesk"),
    ]

    entity = [
        (entity_id, choice(NAMES))
        for entity_id in ENTITY_IDS[2:] + rng.sample(ENTITY_IDS, 20)
    ]
    entity += [("/e/5", "Pell, Ohra")]
    aliases = entity + [
        (entity_id, name.partition(",")[0]) for entity_id, name in entity
    ]
    aliases += [(choice(ENTITY_IDS), choice(NAMES)) for _ in range(30)]
    features = {
        "type": [
            *((choice(ENTITY_IDS), choice(FINE_TYPES)) for _ in range(35)),
            ("/e/5", "/location/citytown"),
        ],
        "type_formatted": [(choice(ENTITY_IDS), choice(TYPES)) for _ in range(50)],
        "popularity": [
            (choice(ENTITY_IDS), choice(["80", "80", "80.0", "7", "n/a"]))
            for _ in range(40)
        ],
        "wikiredirect": rng.sample(aliases, 35),
        "wikidisambiguation": [
            *((choice(ENTITY_IDS), choice(NAMES)) for _ in range(20)),
            ("/e/5", "Ohra"),
        ],
    }
    word_lists = {
        "usstate": [(state, None) for state in STATES],
        "ambcode": [(code, None) for code in ("AM", "Tesk", "Pell", "Marsh")],
        "type_map": [(choice(FINE_TYPES), choice(TYPES)) for _ in range(8)],
    }

    answers = [*EXTERNAL_IDS[:23], *["NIL"] * 5, "NIL4", "NIL7", "nil", "xNIL"]

    def make_answer_line(n_answers: int) -> str:
        fields = [choice(QUERY_IDS[:-2]), *rng.choices(answers, k=n_answers)]
        return choice([" ", "\t", "\v "]).join(fields) + choice(["", "", " ", "\r"])

    edge_case_lines = [
        "",
        " \t",
        "# note",
        " EL1 E1",
        "el1 E1",
        "EL E1",
        "EL2",
        "EL2 \r",
        "EL2x E1",
        "EL3\u00a0E1",
        "EL٣ E1",
    ]
    key_lines = [
        make_answer_line(choice([1, 2, 6])) for _ in range(110)
    ] + edge_case_lines
    run_lines = [
        (run, make_answer_line(1))
        for run in ("a", "b", "É", "broken")
        for _ in range(90)
    ]
    run_lines += [("broken", text) for text in [*edge_case_lines, make_answer_line(2)]]
    return {
        "mention": corrupt_rows(mention),
        "mention_feature_type": corrupt_rows(
            [(mid, choice(TYPES)) for mid in MIDS[20:] + rng.choices(MIDS, k=40)]
        ),
        "asquery": corrupt_rows(asquery),
        "entity": corrupt_rows(entity),
        "entity_feature": [
            (eid, name, value)
            for name, rows in features.items()
            for eid, value in corrupt_rows(rows)
        ],
        "page_link": corrupt_rows(
            [(choice(ENTITY_IDS), *choice(aliases)) for _ in range(80)]
        ),
        "search_result": corrupt_rows(
            [
                (text, eid, choice(["1", "1", "2", "01"]))
                for eid, text in rng.sample(aliases, 45)
            ]
        ),
        "word_list": [
            (name, *row)
            for name, rows in word_lists.items()
            for row in corrupt_rows(rows)
        ],
        "id_map": [
            (choice(EXTERNAL_IDS), add_noise(choice(ENTITY_IDS)) or "")
            for _ in range(40)
        ],
        "eval_query": [
            (
                query,
                add_noise(doc) or "DOC_d1",
                add_noise(choice([text, text.upper()])) or "",
            )
            for query, (_, _, doc, text) in query_mentions.items()
        ],
        "answer_key": [
            (3 * number, text)
            for number, text in enumerate(rng.sample(key_lines, len(key_lines)))
        ],
        "submission_line": [
            (number, *row)
            for number, row in enumerate(rng.sample(run_lines, len(run_lines)))
        ],
        "documents": [
            (1, "Dr. Ann Marsh met Bo Quill in Pell."),
            (2, None),
            (3, ""),
            (4, "\n😀\n"),
        ],
    }
