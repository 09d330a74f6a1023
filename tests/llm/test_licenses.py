"""Tests for license detection. All repositories and copyright lines are synthetic."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from emberledger.llm import license_templates as texts
from emberledger.llm.licenses import scan_licenses
from tests.llm.support import prose, uses_python, with_conflicting_columns
from tests.support import assert_rows, create_df, rows

FILE_SCHEMA = "doc_id long, repository string, path string, text string"

GPL_2_HEADER = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program; if not, write to the Free Software
Foundation, Inc., 59 Temple Place, Suite 330, Boston, MA  02111-1307  USA"""

LGPL_2_1_HEADER = """The GNU C Library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.

The GNU C Library is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
Lesser General Public License for more details.

You should have received a copy of the GNU Lesser General Public
License along with the GNU C Library; if not, see
<https://www.gnu.org/licenses/>."""


def run_license_scan(spark, files, **options):
    return scan_licenses(
        create_df(spark, FILE_SCHEMA, [(n, *file) for n, file in enumerate(files)]),
        **options,
    )


def test_cosine_scores_match_brute_force_tfidf(spark):
    def count_terms(text):
        return Counter(re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)?", text.lower()))

    def compute_tfidf(text):
        idf = {
            term: 1 + math.log((1 + len(texts.TEMPLATES)) / (1 + doc_freq[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    doc_freq = Counter(
        term
        for _, license_text in texts.TEMPLATES
        for term in count_terms(license_text)
    )
    templates = [compute_tfidf(license_text) for _, license_text in texts.TEMPLATES]
    rng = random.Random(1)
    lines = [
        " ".join(
            word if rng.random() < 0.8 else prose(rng.random(), 1)
            for word in license_text.split()
        )
        for _, license_text in texts.TEMPLATES * 8
    ]
    actual = rows(
        run_license_scan(
            spark, [("r", f"{n}.py", line) for n, line in enumerate(lines)]
        ),
        "doc_id",
        "cosine",
    )
    for (_, cosine), vector in zip(actual, map(compute_tfidf, lines), strict=True):
        max_cosine = max(
            sum(weight * template.get(term, 0) for term, weight in vector.items())
            for template in templates
        )
        assert cosine == (
            pytest.approx(max_cosine, abs=1e-6) if max_cosine >= 0.75 else None
        )
    assert 20 < sum(cosine is None for _, cosine in actual) < len(actual) - 20


def test_license_is_resolved_from_header_or_nearest_license_file(spark):
    gnu_header = textwrap.indent(
        textwrap.fill(texts.GNU_NOTICE.format("General", "2"), 60), "# "
    )
    bsd_file = (
        f"Copyright (c) 2019 Ada Quill. All rights reserved.\n\n{texts.BSD_3_CLAUSE}"
    )
    cases = [
        (
            "a",
            "LICENSE",
            f"MIT License\n\nCopyright 2020 Ada Quill\n\n{texts.MIT}",
            "MIT",
            "license_file",
            "LICENSE",
        ),
        ("a", "main.py", prose(1), "MIT", "inherited", "LICENSE"),
        ("a", "src/deep/er/x.py", None, "MIT", "inherited", "LICENSE"),
        ("a", "src/license.py", "", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "lib/Licence.md",
            bsd_file,
            "BSD-3-Clause",
            "license_file",
            "lib/Licence.md",
        ),
        ("a", "/lib//x/y.c", prose(2), "BSD-3-Clause", "inherited", "lib/Licence.md"),
        ("a", "library/y.c", prose(2), "MIT", "inherited", "LICENSE"),
        (
            "a",
            "lib/g.py",
            f"{gnu_header}\n\n{prose(3)}",
            "GPL-2.0",
            "header",
            "lib/g.py",
        ),
        ("a", "odd/COPYING", prose(4), "NOASSERTION", "license_file", "odd/COPYING"),
        ("a", "odd/z.c", prose(5), "NOASSERTION", "inherited", "odd/COPYING"),
        ("a", None, prose(6), None, None, None),
        ("b", "lib/y.c", prose(2), None, None, None),
        (
            "b",
            "long",
            f"{prose(7, 50_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "long",
        ),
        (
            "b",
            "both",
            "All rights reserved.\nReleased under the MIT licence",
            "MIT",
            "header",
            "both",
        ),
        (
            "b",
            "mine",
            "Copyright 2021 Ada Quill, all rights reserved",
            texts.ALL_RIGHTS_RESERVED,
            "header",
            "mine",
        ),
        (
            None,
            "LICENSE-B",
            texts.BSD_2_CLAUSE,
            "BSD-2-Clause",
            "license_file",
            "LICENSE-B",
        ),
        (
            None,
            "LICENSE-A",
            texts.BSD_2_CLAUSE,
            "BSD-2-Clause",
            "license_file",
            "LICENSE-A",
        ),
        (None, "x", prose(8), "BSD-2-Clause", "inherited", "LICENSE-A"),
    ]
    result_df = run_license_scan(spark, [case[:3] for case in cases])
    assert rows(result_df, "doc_id", "license", "origin", "license_path") == [
        (n, *c[3:]) for n, c in enumerate(cases)
    ]
    assert not uses_python(result_df)


def comment_out(text, prefix):
    return "\n".join(f"{prefix} {line}".rstrip() for line in text.split("\n"))


def test_multi_paragraph_comment_headers_override_inherited_license(spark):
    headers = [
        ("GPL-2.0", GPL_2_HEADER),
        (
            "GPL-2.0",
            GPL_2_HEADER.partition("write to")[0]
            + "see <https://www.gnu.org/licenses/>.",
        ),
        ("GPL-3.0", GPL_2_HEADER.replace("version 2", "version 3")),
        (
            "GPL-3.0",
            GPL_2_HEADER.replace("version 2", "version 3").replace(
                "program", "library"
            ),
        ),
        (
            "AGPL-3.0",
            GPL_2_HEADER.replace("version 2", "version 3").replace("GNU", "GNU Affero"),
        ),
        (
            "LGPL-2.0",
            GPL_2_HEADER.replace("program", "library").replace("GNU", "GNU Library"),
        ),
        ("LGPL-2.1", LGPL_2_1_HEADER),
        ("LGPL-3.0", LGPL_2_1_HEADER.replace("2.1", "3")),
        ("BSD-2-Clause", texts.BSD_2_CLAUSE),
        ("BSD-3-Clause", texts.BSD_3_CLAUSE),
        ("Apache-2.0", texts.APACHE_NOTICE),
    ]
    comment_styles = [
        ("#", "\n"),
        (" *", "\n"),
        ("//", "\r\n"),
        ("dnl", "\n"),
        ("", "\n"),
    ]
    cases = [
        (
            name,
            f"{comment_out(f'{prose(1)}\n\n{header}\n', prefix)}\n{prose(2)}".replace(
                "\n", newline
            ),
        )
        for name, header in headers
        for prefix, newline in comment_styles
    ]
    files = [
        *(("r", f"{n}.c", text) for n, (_, text) in enumerate(cases)),
        ("r", "LICENSE", texts.MIT),
    ]
    actual = rows(run_license_scan(spark, files), "doc_id", "license", "origin")
    assert actual[:-1] == [(n, name, "header") for n, (name, _) in enumerate(cases)]


def test_license_files_without_notice_match_on_full_text(spark):
    files = [("a", "COPYING.LESSER", texts.LGPL_3), ("b", "LICENSE", texts.CC0)]
    assert rows(run_license_scan(spark, files), "doc_id", "license", "cosine") == [
        (0, "LGPL-3.0", 1.0),
        (1, "CC0-1.0", 1.0),
    ]


def test_best_line_window_matches_brute_force(spark):
    # Synthetic notices with random word substitutions and line wrapping, so some score below the threshold.
    rng = random.Random(2)
    full_files = []
    windows = []
    for n, license_text in enumerate(
        [GPL_2_HEADER, texts.BSD_3_CLAUSE, texts.MIT, texts.ISC] * 3
    ):
        words = [
            word if rng.random() < 0.95 else prose(rng.random(), 1)
            for word in license_text.split()
        ]
        lines = textwrap.wrap(
            " ".join([prose(n, 20), *words, prose(-n, 20)]), rng.randrange(60, 300)
        )
        full_files.append((str(n), "x", "\n#\n".join(lines)))
        windows += [
            (str(n), "x", " ".join(lines[i:j]))
            for j in range(len(lines) + 1)
            for i in range(j)
        ]
    expected = rows(
        run_license_scan(spark, windows).groupBy("repository").max("cosine")
    )
    assert rows(run_license_scan(spark, full_files), "repository", "cosine") == expected
    assert sum(cosine is not None for _, cosine in expected) > len(expected) / 2


def test_resolves_known_spdx_tags_and_ignores_unknown_tags(spark):
    tags = {
        name: name for name, _ in texts.TEMPLATES if name != texts.ALL_RIGHTS_RESERVED
    }
    tags |= {
        f"{name}-{suffix}": name
        for name in tags
        if "GPL" in name
        for suffix in ("only", "or-later")
    }
    tags |= dict.fromkeys(["Zlib", "Apache-1.1", "BSD-4-Clause", "EPL-2.0", "GPL-1.0"])
    files = [
        ("r", f"{n}.c", f"/* SPDX-License-Identifier: {tag} */\n{prose(n)}")
        for n, tag in enumerate(tags)
    ]
    assert rows(run_license_scan(spark, files), "doc_id", "license") == list(
        enumerate(tags.values())
    )


def test_handles_duplicate_rows_and_conflicting_columns(spark):
    files_df = create_df(
        spark, FILE_SCHEMA, [(None, "r", "x", "Released under the MIT License.")] * 3
    )
    result_df = scan_licenses(
        with_conflicting_columns(files_df, "id", "license", "own", "folder", "cosine")
    )
    assert_rows(result_df, [(None, "r", "x", "MIT", "header", "x", 1.0)] * 3)


def test_empty_input_returns_no_rows(spark):
    assert rows(run_license_scan(spark, [])) == []
