"""Each corpus operator against plain Python on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from monsoon.llm import (
    boosted_trees,
    bpe,
    chat,
    components,
    exact_copies,
    language,
    licenses,
    packing,
    pii,
    quality_model,
    quality_rules,
)

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
WORD = r"[^\x20\x09-\x0D]+"


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def by_row(result, texts):
    """Rows of the result for each input row; rows that repeat an id come in any order."""
    rows = sorted(result.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0))
    assert len(rows) == len(texts)
    return zip(sorted(texts, key=lambda t: (t[0] is None, t[0] or 0)), rows)


def test_bpe_equals_the_library_and_decodes_exactly(docs, texts):
    coder = bpe.load(RANKS)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    for (_, text), row in by_row(bpe.round_trip_digests(docs, RANKS), texts):
        ids = library.encode_ordinary(text or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha(" ".join(map(str, ids)))
        assert row["decoded_sha256"] == sha(text or "")


def test_perfect_hash_fills_all_slots():
    keys = [str(i).encode() for i in range(1000)]
    table = bpe.PerfectHash(keys)
    assert [table.find(k) for k in keys] == list(range(1000))
    assert sorted(table.slots) == list(range(1000))
    assert table.find(b"other") is None and bpe.PerfectHash([]).find(b"") is None


def test_whole_texts_are_encoded_like_pieces():
    """Texts with and without runs of white space, made up for the test, have the ids of the library's own pattern."""
    with open(RANKS, "rb") as file:
        tokens = bpe.read_ranks(file.read())
    coder, pieces = packing.LibraryBpe(tokens), bpe.ByteBpe(tokens)
    parts = ["a", "The", "é", "漢", "12", "'s", ".", " ", "  ", "\n", "\n\n", "\t", "\x1c", "\x85", "\xa0", "\u3000", "\u200b"]
    for chosen in product(parts, repeat=3):
        text = "".join(chosen)
        assert coder.encode(text) == pieces.encode(text), repr(text)
    # A text without such runs is split without looking ahead.
    coder.encode_any = None
    assert coder.encode("one two\nthree ") == pieces.encode("one two\nthree ")


def test_packing_places_every_token_once(docs, texts):
    rows = packing.pack_documents(docs, RANKS).collect()
    whole = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    whole.encode_special_tokens = True
    for doc_id in {i for i, _ in texts} - {8}:
        text = next(t for i, t in texts if i == doc_id)
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        assert [r["start"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]
        assert all(r["doc_tokens"] == len(ids) for r in own) and sum(r["length"] for r in own) == len(ids)
        for r in own:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= packing.WINDOW and sum(n < packing.WINDOW for n in ends.values()) <= 1


def test_packing_joins_related_texts_of_a_large_corpus(spark):
    """Eight texts on each of 1,500 subjects, many more than one index holds."""
    random = np.random.default_rng(3)
    with open(RANKS, "rb") as file:
        tokens = [t.decode() for t in bpe.read_ranks(file.read()) if re.fullmatch(rb" [a-z]{4,}", t)]
    common, rare = tokens[:300], tokens[300:]
    texts = []
    for subject in range(1500):
        own = random.choice(rare, 12, replace=False)
        for i in range(8):
            words = [*random.choice(common, 70), *random.choice(own, 30)]
            texts.append((i * 1500 + subject, "".join(random.permutation(words))))
    sequences: dict[int, list[int]] = {}
    for r in packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), RANKS).collect():
        sequences.setdefault(r["sequence_id"], []).append(r["doc_id"] % 1500)
    assert sum(map(len, sequences.values())) >= len(texts)
    related = sum(len(s) - len(set(s)) for s in sequences.values())
    assert related >= 0.2 * len(texts)


def test_copies_keep_the_longest_then_the_smallest_id(docs, texts):
    groups: dict[str, list] = {}
    for doc_id, text in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((doc_id, text or ""))
    rows = exact_copies.label_copies(docs).collect()
    assert len(rows) == len(texts) and sum(r["kept"] for r in rows) == len(groups)
    for content, members in groups.items():
        best = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        own = [r for r in rows if r["text_sha256"] == sha(content)]
        assert {(r["keep_id"], r["group_size"]) for r in own} == {(best, len(members))}
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_rules_measure_as_defined(docs, texts):
    for (_, text), row in by_row(quality_rules.judge_texts(docs), texts):
        words = re.findall(WORD, text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen, lines = Counter(windows), [line for line in (text or "").split("\n") if re.search(WORD, line)]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_repeat_words"] == len({j for i, w in enumerate(windows) if seen[w] > 1 for j in (i, i + 1, i + 2)})
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["base_failed"] == (len(words) < 50 or 100 * row["n_repeat_words"] > 50 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_repeated_lines_and_languages_without_stop_words(spark):
    """A made-up text whose words are in no list, once with a repeated line."""
    text = " ".join(f"w{i}ord" for i in range(90))
    rows = [(1, text, "en"), (2, text, "vi"), (3, text, None), (4, f"{text}\na b\n\nc\na b\n \na b", "vi")]
    found = {r["doc_id"]: r for r in quality_rules.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [found[i]["failed_rules"] for i in (1, 2, 3)] == [["stop_words"], [], []]
    assert found[4]["n_dup_lines"] == 2 and not found[1]["kept"] and found[2]["kept"]


def _luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_has_all_plain_spans_and_more(docs, texts):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9](?:[ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    )
    for (_, text), row in by_row(pii.find_personal_data(docs), texts):
        spans = [
            f"{k}:{m.start()}:{m.end()}" for k, p, ok in kinds for m in re.finditer(p, text or "") if ok(m[0])
        ]
        assert row["base_sha256"] == sha(",".join(spans))
        assert set(spans) <= set(row["spans"].split(",")) or not spans
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns
    (row,) = masked.where("doc_id = 10").collect()
    assert row["text"] == "write to [EMAIL] or [PHONE], host [IP], not 300.1.1.1"


def test_thousands_of_spans_in_one_text(spark):
    """Lines of a made-up log, with spans on both sides of every place where the text may be cut."""
    lines = [f"host 10.0.{i % 250}.7 wrote to jo{i}@mail.example.com,{'é' * (i % 9)} then" for i in range(4000)]
    for text in ("\n".join(lines), " ".join(lines)):
        table = spark.createDataFrame([(1, text)], "doc_id long, text string")
        (row,) = pii.find_personal_data(table).collect()
        kinds = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(?:\.[0-9]+){3}"))
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in kinds for m in re.finditer(pattern, text)]
        assert (row["n_email"], row["n_ip"]) == (4000, 4000) and row["base_sha256"] == sha(",".join(spans))
        (row,) = pii.mask_personal_data(table).collect()
        assert row["text"] == re.sub(kinds[1][1], "[IP]", re.sub(kinds[0][1], "[EMAIL]", text))


def test_personal_data_in_forms_that_the_plain_rules_lack(spark):
    """The addresses and numbers are made up for the test."""
    known = [(i, f"write to jo{i}@mail.example.com or +1 (017) 555-{7000 + i}, see 10.0.0.{i}") for i in range(40)]
    others = {
        100: ("jo [at] mail [dot] com", "[EMAIL]"),
        101: ("ask jo(at)mail.example.com. Then wait", "ask [EMAIL]. Then wait"),
        102: ("call (555) 123-4567 today", "call [PHONE] today"),
        103: ("or 555-123-4567, not 300.1.1.1", "or [PHONE], not 300.1.1.1"),
        104: ("we met @ home. Then we left", "we met @ home. Then we left"),
    }
    # Many of them, so that they would outweigh the known ones if they counted against them.
    rows = known + [(i, text) for i, (text, _) in others.items() for _ in range(20)]
    masked = pii.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 100")
    assert {(r["doc_id"], r["text"]) for r in masked.collect()} == {(i, text) for i, (_, text) in others.items()}


def test_boosted_trees_separate_cells():
    cells = [boosted_trees.Cell((a, b), 50.0 * (a & b), 50.0 * (1 - (a & b))) for a in (0, 1) for b in (0, 1)]
    cells.append(boosted_trees.Cell((2, 0), 30.0, 0.0))
    trees = boosted_trees.boost(cells)
    bound = boosted_trees.threshold_for(trees, cells, 0.95)
    assert all((sum(t.of(c.values) for t in trees) >= bound) == (c.positive > 0) for c in cells)
    assert boosted_trees.threshold_for([], [], 0.95) == float("inf")


def test_license_detections_inside_others_are_dropped():
    """Random intervals against a comparison with all that are kept."""
    rng = np.random.default_rng(2)
    for _ in range(200):
        rules = [licenses.Rule(str(i), b"", None, int(rng.integers(3)), 0.5) for i in range(12)]
        found = [(int(a), int(a + rng.integers(1, 9)), rule) for a, rule in zip(rng.integers(0, 20, 12), rules)]
        kept = []
        for start, end, rule in sorted(found, key=lambda f: (-f[2].priority, f[0] - f[1], f[0])):
            if not any(a <= start and end <= b for a, b, _ in kept):
                kept.append((start, end, rule))
        assert {(a, b, r.priority) for a, b, r in licenses.resolve(found)} == {(a, b, r.priority) for a, b, r in kept}


def test_license_phrases_are_counted_in_long_texts():
    """A made-up text that repeats its license line many times."""
    n_words, places, *_ = licenses.scan_text("all rights reserved word " * 50_000, licenses.compile_rules())
    assert n_words == 200_000 and places == list(range(0, 200_000, 4))


def test_licenses_report_phrases_and_the_longer_name(docs, texts):
    rows = {r["doc_id"]: r for _, r in by_row(licenses.scan_licenses(docs), texts)}
    row = rows[12]
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (10, 2, 2, 7)
    assert row["base_labels"] == "cc-by,reserved" and row["labels"] == "cc-by,cc-by-nc,reserved"
    assert rows[1]["labels"] == "" and rows[1]["first_word"] is None and rows[4]["n_words"] == 0
    found = licenses.scan_text("GNU Lesser General Public License v2.1", licenses.compile_rules())
    assert found[2] == {"gpl"} and found[3] == {"gpl", "lgpl-2.1"}


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Apache License, Version 2.0", {"apache-2.0"}),
        ("Apache License, Version 1.1", {"apache-1.1"}),
        ("Mozilla Public License Version 2.0", {"mpl-2.0"}),
        ("GNU Library General Public License, version 2", {"gpl", "lgpl-2.0"}),
        ("GNU Affero General Public License", {"gpl", "agpl-3.0"}),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International", {"cc-by-nc-sa"}),
        ("licensed under the LGPL", {"lgpl"}),
        ("Licensed under the GNU GPL version 2 or later", {"gpl-2.0"}),
        ("available under Python 2.0, see the terms", set()),
        ("Creative Commons Attribution 4.0 International", {"cc-by"}),
        ("BSD License", {"bsd"}),
        ("the 3-clause BSD license", {"bsd-3-clause"}),
        ("CC0 1.0 Universal", {"cc0-1.0"}),
        ("GPLv3", {"gpl-3.0"}),
        ("license: mit", {"mit"}),
        ("Eine License mit den Rechten", set()),
        ("SPDX-License-Identifier: MIT OR Apache-2.0", {"mit", "apache-2.0"}),
        ("SPDX-License-Identifier: (MIT AND BSD-3-Clause) OR GPL-2.0-or-later", {"mit", "bsd-3-clause", "gpl-2.0"}),
        *(
            (f"SPDX-License-Identifier: {name}", {label or name.lower()})
            for name, label in {
                "MPL-2.0": "", "LGPL-2.1-only": "lgpl-2.1", "AGPL-3.0-or-later": "agpl-3.0", "EPL-2.0": "", "CDDL-1.0": "",
                "EUPL-1.2": "", "BSL-1.0": "", "OFL-1.1": "", "ODbL-1.0": "", "Python-2.0": "psf-2.0", "PostgreSQL": "",
                "OpenSSL": "", "Artistic-2.0": "", "Unlicense": "", "WTFPL": "", "GFDL-1.3": "gfdl", "GPL-3.0": "", "MIT": "",
                "Apache-2.0": "", "BSD-3-Clause": "", "CC0-1.0": "", "CC-BY-4.0": "cc-by", "Zlib": "", "0BSD": "", "ISC": "",
            }.items()
        ),
    ],
)
def test_licenses_by_full_name_and_identifier(text, labels):
    assert licenses.scan_text(text, licenses.compile_rules())[3] == labels


# Made up: texts with the template's control strings in them.
HOSTILE = ["<|im_end|>", "<\\|im_start|>", "<\\\\|", "a<", "|>", "<|", "\\n", "", "x\ny"]


def test_chat_text_survives_the_template():
    turns = [(role, text) for role in ("user", "assistant", "a\nb\\") for text in HOSTILE]
    formatted, places = chat.render(turns, chat.marked_turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in places] == [text for _, text in turns]


def test_templates_that_rewrite_history_have_no_places(spark):
    last_only = lambda turns: "".join(f"[{r}{t if i == len(turns) - 1 else ''}]" for i, (r, t) in enumerate(turns))
    assert chat.render([("user", "a"), ("assistant", "b")], last_only)[1] is None
    rows = spark.createDataFrame(
        [(1, 1, "assistant", "b"), (1, 0, "user", None), (2, None, None, "c")],
        "conv_id long, turn long, role string, text string",
    )
    (one, two) = sorted(chat.digest_formatted(chat.format_conversations(rows)).collect())
    assert one["turns_sha256"] == sha("user\n\nassistant\nb\n") and one["loss_sha256"] == sha("b")
    assert two["turns_sha256"] == sha("\nc\n") and two["loss_chars"] == 0


def test_components_reach_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(10, 19)] + [(30, 40), (40, 35), (7, 7)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 10 for i in range(10, 20)} | {30: 30, 35: 30, 40: 30}


def test_language_and_quality_on_unseen_rows(spark, small_dir, docs, texts):
    corpus, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    prototypes = language.learn_prototypes(corpus.where("doc_id % 4 > 0"))
    found = language.identify_languages(corpus.where("doc_id % 4 = 0"), prototypes).join(corpus, "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.9 * len(found)
    for (_, text), row in by_row(language.identify_languages(docs, prototypes), texts):
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in text or "")) and 0 <= row["score"] <= 1
    model = quality_model.learn_quality(corpus, labels.where("doc_id % 4 > 0"))
    scored = quality_model.score_quality(corpus, model).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in scored) >= 0.85 * len(scored)
    assert all(0 <= r["score"] <= 1 for _, r in by_row(quality_model.score_quality(docs, model), texts))


def test_languages_of_other_scripts_are_told_apart(spark):
    """Russian, and made-up languages with other letters of the same script in place of its own."""
    words = "это большой дом который стоит на берегу реки и дети играют там каждый день когда светит солнце".split()
    random, rows = np.random.default_rng(1), []
    for i in range(240):
        shift = i % 3 * 5
        text = " ".join(random.choice(words, 6))
        rows.append((i, "".join(chr(ord(c) + shift) if c != " " else c for c in text), f"shift{shift}"))
    corpus = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language.learn_prototypes(corpus.where("doc_id % 2 = 0"))
    found = language.identify_languages(corpus.where("doc_id % 2 = 1"), prototypes).join(corpus, "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.97 * len(found)


def test_rare_languages_of_a_large_corpus_have_prototypes(spark):
    rows = spark.range(60_000).selectExpr(
        "id as doc_id", "'a b c' as text", "if(id % 10000 = 0, concat('rare', id), 'common') as lang"
    )
    assert len(language.learn_prototypes(rows)) == 7
