import textwrap
from hashlib import sha256
from pathlib import Path

import pyspark
import pytest

from fundwatch.llm.licence_texts import ALL_RIGHTS_RESERVED, TEXTS
from fundwatch.llm.licences import built_in_licences, read_licences, scan_licences
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import collect_tuples

# The copyright holders and modified licences are synthetic test data.
MIT = TEXTS["MIT"]
RESPELLED_MIT = (
    TEXTS["MIT"]
    .replace("sublicense", "sub-licence")
    .replace("and/or", "&/or")
    .replace('"', "”")
)
BULLETED_BSD = (
    TEXTS["BSD-3-Clause"].replace("1.", "*").replace("2.", "*").replace("3.", "(c)")
)
BUNDLED_CC0 = (
    Path(pyspark.__file__)
    .with_name("licenses")
    .joinpath("LICENSE-CC0.txt")
    .read_text("utf-8")
)
SYSTEM_LICENCES = Path("/usr/share/common-licenses")
PUBLISHED_LICENCES = {
    name: Path(__file__)
    .with_name("licences")
    .joinpath(f"{name}.txt")
    .read_text("utf-8")
    for name in ("CC-BY-4.0", "CC-BY-SA-4.0", "Unlicense")
}
CASES = {
    "as it is": (TEXTS["MIT"], "MIT", []),
    "titled": (
        f"The MIT License (MIT)\n\nCopyright (c) 2021 Example Ltd\n\n{TEXTS['MIT']}\n",
        "MIT",
        [],
    ),
    "respelt": (RESPELLED_MIT.upper(), "MIT", []),
    "rewrapped comment": (
        " * © Example\r\n * " + "\r\n * ".join(textwrap.wrap(TEXTS["MIT"], 23)),
        "MIT",
        [],
    ),
    "changed condition": (
        TEXTS["MIT"].replace("free of charge", "for a fee"),
        None,
        [],
    ),
    "added clause": (TEXTS["MIT"] + " Use it for good.", None, []),
    "bullets and owner": (
        BULLETED_BSD.replace("HOLDER OR", "OWNER OR"),
        "BSD-3-Clause",
        [],
    ),
    "reserved": (
        f"Copyright 1999 Example\nAll rights reserved.\n{TEXTS['BSD-2-Clause']}",
        "BSD-2-Clause",
        [ALL_RIGHTS_RESERVED],
    ),
    "https": (
        "Copyright [yyyy] [name]\n" + TEXTS["Apache-2.0"].replace("http:", "https:"),
        "Apache-2.0",
        [],
    ),
    "notices": (
        f"{generate_text(1, 30, 10)}\nLicensed under CC BY-NC 4.0.\n// SPDX-License-Identifier: MIT",
        None,
        ["CC-BY-NC-4.0", "MIT"],
    ),
    "version": (
        "x\nThis work is licenced under the GNU General Public License, version 2.",
        None,
        ["GPL-2.0-only"],
    ),
    "known by its digest": (BUNDLED_CC0, "CC0-1.0", []),
    **{
        f"published {name}": (text, name, [])
        for name, text in PUBLISHED_LICENCES.items()
    },
    "condition beside the holder": (
        f"Copyright (c) 2020 Example. Commercial use is forbidden.\n{MIT}",
        None,
        [],
    ),
    "condition in the same sentence": (
        f"Copyright 2020 Example, for teaching only\n{MIT}",
        None,
        [],
    ),
    "reserved beside the holder": (
        f"Copyright 2020 Example Ltd. All rights reserved.\n{MIT}",
        "MIT",
        [ALL_RIGHTS_RESERVED],
    ),
    "long name": (
        f"© 2020 Dr. J. Q. Example <no-reply@example.is>, Example Co. Ltd. and others.\n{MIT}",
        "MIT",
        [],
    ),
    "denial": ("x\nThis work is not licensed under the MIT License.", None, []),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES.values())]
    docs = with_colliding_columns(
        make_corpus_df(
            spark, [*rows, rows[0], (None, TEXTS["ISC"]), *make_edge_case_rows()]
        )
    )
    result_df = scan_licences(docs, built_in_licences(spark))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows) + 1 + len(make_edge_case_rows())
    return {row.doc_id: row for row in result_rows}


@pytest.mark.parametrize("name", CASES)
def test_matching_ignores_only_spelling_and_formatting(scanned, name):
    row = scanned[list(CASES).index(name)]
    assert (row.licence, row.notices) == CASES[name][1:]


def test_category_uses_full_text_match_then_strictest_notice(scanned):
    categories = [
        scanned[list(CASES).index(name)].category
        for name in ("reserved", "notices", "denial")
    ]
    assert categories == ["permissive", "non-commercial", None]


def test_edge_case_texts_do_not_match_and_null_id_is_scanned(scanned):
    assert all(
        (scanned[doc_id].licence, scanned[doc_id].notices) == (None, [])
        for doc_id, _ in make_edge_case_rows()
    )
    assert scanned[None].licence == "ISC"


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="the system ships no licence texts"
)
def test_detects_long_licences_in_system_licence_files(spark):
    spdx_suffixes = {"Apache-2.0": "", "MPL-2.0": "", "LGPL-2.1": "-only"}
    spdx_suffixes |= dict.fromkeys(["GPL-2", "GPL-3", "LGPL-3"], ".0-only")
    docs = make_corpus_df(
        spark,
        [
            (doc_id, (SYSTEM_LICENCES / name).read_text("utf-8"))
            for doc_id, name in enumerate(spdx_suffixes)
        ],
    )
    result_rows = collect_tuples(
        scan_licences(docs, built_in_licences(spark)), "doc_id", "licence"
    )
    assert [licence for _, licence in result_rows] == [
        name + suffix for name, suffix in spdx_suffixes.items()
    ]


def test_canonical_digest_uses_only_alphanumeric_characters(spark):
    texts = [
        generate_text(seed, 40, 7).title().replace(" ", ", \t") + " (20) — ٣"
        for seed in range(5)
    ]
    expected = [
        sha256("".join(filter(str.isalnum, text.lower())).encode()).hexdigest()
        for text in texts
    ]
    docs = make_corpus_df(
        spark,
        [
            (doc_id, f"# Copyright 2020 Example\n1. {text}")
            for doc_id, text in enumerate(texts)
        ],
    )
    result_df = scan_licences(docs, built_in_licences(spark))
    assert collect_tuples(result_df, "doc_id", "canonical_sha256") == list(
        enumerate(expected)
    )


def test_reads_custom_licences_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use it whilst\nit lasts.")
    (tmp_path / "Blank.txt").write_text("---\n")
    licences = read_licences(spark, str(tmp_path))
    result_df = scan_licences(
        make_corpus_df(spark, [(1, "Use it, while it lasts!"), (2, "")]), licences
    )
    assert collect_tuples(result_df, "doc_id", "licence", "category") == [
        (1, "House-1.0", None),
        (2, None, None),
    ]
    assert scan_licences(make_corpus_df(spark, []), licences).collect() == []
