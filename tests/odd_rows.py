"""Edge-case rows to append to the sample tables. All names, addresses and malformed texts are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import arrow_table, timestamp_at_day, page, record, make_cv_file_row
from vitaweave.sources.schemas import TABLE_SCHEMAS, to_ddl

LONG_CV = "Skills:\n" + "".join(
    f"line {n} with a aplpe 🚀 and Python, i  think!!\n" for n in range(450)
)
STUFFED_CV = (
    " ".join(f"stuffed{n}" for n in range(260) for _ in range(12)) + " python review"
)
TEXTS = {
    9001: "",
    9002: "\ufeffEDUCATION\r\nMSc\rExperience:\n12+ years, 100 years, 3 ANS\nİSTANBUL Java. CI CD c++ .NET",
    9003: b"caf\xe9 \xef\xbf\xbd python\r\xff\n\xf0\x9f\x9a sql",
    9004: None,
    9005: LONG_CV,
    9006: STUFFED_CV,
    9007: "the the the the a a a i ,, (x )\n𐐀𐐁 and 𐐨API met Anna  Berg Lund; KPIs. Next\n- a\n• b 2019–2020 1999-2001",
    9008: "well-\n known self-\ntaught a-\nb-\nc me@mail.example +1 (000) 555-0100 https://x.example/me.png",
    9009: "12345 !!! ...",
}
SKILL_CELLS = [
    None,
    " ",
    "[]",
    "['', 'C++', \"A, B\", 42, 'it\\'s', 'a\\nb',]",
    "[Python, java, PYTHON]",
    "CI/CD;;ci cd; .NET ,Node.js,`tick`",
    "['Python' 'SQL']",
    "!!!;\u00a0Java\u00a0",
]

EDGE_CASE_ROWS = {
    "job_postings": [
        {"row_pos": 900},
        {
            "row_pos": 901,
            "job_id": 1,
            "title": " \t",
            "description": "the and of",
            "salary": "0-0",
        },
        *(
            {
                "row_pos": 910 + n,
                "job_id": 910 + n // 2,
                "title": "Python Developer",
                "description": 'Review "python" services,\r\nwith SQL \\ Java. '
                * (1 + n % 2),
                "company_name": "Odd & Co" if n % 4 else None,
                "experience": ["5-2 years", " 3 – 4 YRS ", "7+years", "100 years"][
                    n % 4
                ],
                "salary": ["60k-40k", "40K - 60000", "0-5", "1234567890-1234567891"][
                    n % 4
                ],
                "salary_unit": [" usd ", "", None][n % 3],
                "required_skills": raw_skills,
                "posted_at": timestamp_at_day(7 * n - 1e-6 * (n % 2)),
            }
            for n, raw_skills in enumerate(SKILL_CELLS)
        ),
        *(
            {
                "row_pos": 950 + n,
                "title": "Copied Role",
                "required_skills": "a;b;c;d;e;Python",
            }
            for n in range(12)
        ),
    ],
    "job_feed": [
        record(9000 + n, raw_record, sent=n % 3)
        for n, raw_record in enumerate(
            [
                "",
                "\u00a0\n",
                "id,title,x",
                '7,"open',
                '7,"closed"x',
                '7,a"b,"c""d","e,\nf"',
                '"-8","NA",,null',
                "9223372036854775808,big",
                " 9,spaced",
                "NA,no id",
                "910,t,,,,,,,,,,,2147483648",
                "910,t,,,,,,,,,,,3",
                "910,t,,,,,,,,,,,3,",
                "0011",
            ]
        )
    ],
    "cv_files": [
        *(
            make_cv_file_row(
                n, text, file_path=f"odd/{n % 4}.pdf.txt", account_id=n % 2
            )
            for n, text in TEXTS.items()
        ),
        *(
            make_cv_file_row(
                cv_id,
                None,
                file_path=f"odd/{cv_id}.PdF",
                uploaded_at=timestamp_at_day(25.99),
            )
            for cv_id in (9020, 9021, 9022)
        ),
        make_cv_file_row(
            9023, None, file_path="odd/9020.PdF", decode_error="encrypted"
        ),
    ],
    "cv_pages": [
        *[
            page(
                9020,
                0,
                "<img src=x> Python",
                [("A+B+Arial", 9.5), ("Arial", 16.5), None, (None, 12.0)],
            )
        ]
        * 3,
        page(9020, 3, None, [("arial", 12.0), ("Arial", None)]),
        {
            **page(9021, 1, "second page only"),
            "blocks": [None, {"lines": None}, {"lines": [None, {"spans": None}]}],
        },
        {**page(9023, 0, "not decoded"), "blocks": None},
        page(9001, 0, "pages of a plain file"),
        page(9999, 2, "orphan"),
    ],
    "cv_words": [
        *[(9020, 0, "edge", 36.0, 576.0, 36.0, 756.0)] * 2,
        *(
            (9020, 0, f"hidden{n % 3}", 40.0 + n, 41.0 + n, 100.0, 101.0)
            for n in range(90)
        ),
        *(
            (9020, 0, "column", x0, x0 + 10, y, y + 10)
            for y, right_x0 in ((200, 74), (220, 74.5))
            for x0 in (40, right_x0)
        ),
        *((9020, 1, word, 100.0, 50.0, 300.0, 310.0) for word in ("reversed", "again")),
        (9021, 0, "unsized", 50.0, 60.0, 50.0, 60.0),
        (9999, 0, "orphan", -5.0, 900.0, 0.0, 1.0),
    ],
    "cv_raster": [
        *[(9020, 0, 0, [251] * 7 + [250] * 3 + [None])] * 2,
        (9020, 1, 0, [0]),
        (9021, 0, 0, []),
    ],
    "cv_fields": [
        *[
            {
                "cv_id": 9002,
                "email": " ",
                "education": [None],
                "experience": [],
                "designation": ["Dev"],
            }
        ]
        * 2,
        {
            "cv_id": 9005,
            "email": "",
            "total_experience": 0.0,
            "experience_years": 9.0,
            "skills": [""],
        },
        {"cv_id": 9006, "total_experience": -1.0},
        {"cv_id": 9999},
    ],
    "cv_issues": [
        *(
            (9005, 4090 + n, None, offset, 5)
            for n, offset in enumerate(range(8170, 8215))
        ),
        (9005, 1, "WIDE", 8000, 9000, None, None, [None, "a", "b", "c", "d", "e", "f"]),
        (9005, 2, "FAR", 50_000, None, " ", "past the end", [""], "misspelling"),
        *[(9007, -1, "HYPHENATION", 0, 0, " Python ")] * 2,
        (9007, 3, "hyphenation", 0, 0, " KPIS "),
        (9001, 0, "EMPTY", 0, 3),
        (9003, 0, "LOSSY", 0, 3),
    ],
    "cv_terms": [
        (9005, " APLPE\n", None),
        (9005, "aplpe", "ORG"),
        (9007, " ", "ORG"),
        (9003, "caf", "ORG"),
    ],
    "applications": [
        *[(9000, 9005, 910, timestamp_at_day(0), None)] * 2,
        (9001, 9005, 910, timestamp_at_day(30), False),
        (9002, 9005, 910, timestamp_at_day(60), True),
        *(
            (9100 + cv_id, cv_id, job_id, timestamp_at_day(1), False)
            for cv_id, job_id in zip(TEXTS, [1, 911, 912, 913, 77777] * 2)
        ),
    ],
    "word_lists": [
        ("heading_a", "skills"),
        ("lexicon_aa", "line"),
        ("known_name", "next"),
    ],
}


def write_tables_with_edge_cases(samples_dir: Path, output_dir: Path) -> str:
    """Copy the sample tables to ``output_dir`` with the edge-case rows appended."""
    for name, columns in TABLE_SCHEMAS.items():
        edge_cases = arrow_table(to_ddl(columns), EDGE_CASE_ROWS.get(name, ()))
        sample = (
            pq.read_table(samples_dir / f"{name}.parquet")
            .select(edge_cases.column_names)
            .cast(edge_cases.schema)
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
