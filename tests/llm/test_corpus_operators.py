"""Corpus operators against brute force on small tables that the tests build, odd rows included."""

import os
import random
import re
import shutil
import subprocess
import sys
import time
from base64 import b64encode, urlsafe_b64encode
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from supportlake.llm import decontaminate, labelled, licenses, mixing, ngram_join, quality, secrets, spots, suffix_dedup, template_lines, toxicity
from supportlake.llm.arrays import joined
from supportlake.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, `rank` int"
WORDS = [a + b for a in "ka ro mi tu se lo ve na pi do".split() for b in "lan ter dos vik mur zen pol gar".split()]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, a text that repeats itself, and odd rows."""
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(1, 400)) for _ in range(60)]
    base, passage = prose(rng, 120).split(), prose(rng, 60)
    texts += [" ".join(base)] * 5
    for k in range(25):
        near = list(base)
        for _ in range(k % 3 + 1):
            near[rng.randrange(120)] = f"edit{k}"
        texts.append(" ".join(near))
    texts += [f"{prose(rng, 30)}\n{passage}\n{prose(rng, 20)}" for _ in range(8)]
    texts += [None, "", " \t\n", "one two", "One  TWO", "wort " * 300, "é" * 250, prose(rng, 9000)]
    out = [(i, t, "en", f"s{i % 4}" if i % 9 else None, 0, "x", 1) for i, t in enumerate(texts)]
    return out + [out[3], (None, texts[60], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_bitmaps_rule_out_long_texts_that_are_not_similar():
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 9000).astype(np.uint64)
    whole = hashes[:4200]
    others = [hashes[:3700], hashes[2100:6300], hashes[:300]]  # similar, half the same, too short for bits of its own
    long = [ngram_join._long_parity(x) for x in (whole, *others)]
    batch = pa.RecordBatch.from_pydict({"a": [0] * 3, "b": [1, 2, 3], "both": [len(whole) + len(x) for x in others], "long": long[:1] * 3, "long_b": long[1:]})
    assert next(ngram_join._close(iter([batch]))).column(1).to_pylist() == [1, 3]


def test_bitmaps_that_are_shuffled_with_candidates_are_small_and_tell_texts_apart():
    hashes = np.random.default_rng(5).integers(0, 1 << 63, 1000).astype(np.uint64)
    whole, similar, half = (ngram_join._parity(x) for x in (hashes[:500], hashes[:450], hashes[250:750]))
    assert len(whole) <= 128
    assert np.bitwise_count(whole ^ similar).sum() * 9 <= 950
    assert np.bitwise_count(whole ^ half).sum() * 9 > 1000


def test_near_duplicate_groups_equal_those_of_all_pairs(docs, rows, none):
    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and root[a] < root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    got = ngram_join.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root[r.doc_id])
        else:
            assert r.component_id == 60
    assert ngram_join.near_duplicate_groups(none).count() == 0


def test_similar_sets_share_a_signature_whatever_the_frequencies():
    rng = np.random.default_rng(2)
    for _ in range(150):
        n = int(rng.integers(1, 600))
        levels = rng.integers(0, 12, 1 << 10).astype(np.uint8)
        a = np.unique(rng.integers(1, 1 << 63, n, dtype=np.uint64))
        b = a[rng.permutation(len(a))[:-(-len(a) * 8 // 10)]]
        b.sort()
        assert np.intersect1d(ngram_join.signatures(a, levels)[0], ngram_join.signatures(b, levels)[0]).size


def test_repeated_bytes_are_those_of_all_200_byte_strings(docs, rows, none):
    texts = [(t or "").encode() for _, t, *_ in rows]
    seen = {}
    for t in texts:
        for i in range(len(t) - 199):
            seen[t[i:i + 200]] = seen.get(t[i:i + 200], 0) + 1
    want = []
    for (i, *_), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for j in range(len(t) - 199):
            if seen[t[j:j + 200]] > 1:
                gone[j:j + 200] = True
        want.append((i if i is not None else -1, bytes(np.frombuffer(t, np.uint8)[~gone[:-1]]), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum())))
    got = [(r[0] if r[0] is not None else -1, bytes(r[1]), r[2], r[3]) for r in suffix_dedup.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_suffix_arrays_equal_sorted_suffixes():
    rng = random.Random(1)
    for _ in range(300):
        text = [rng.randint(1, rng.choice([1, 2, 4, 400])) for _ in range(rng.randint(1, 60))] + [0]
        order = suffix_array(np.array(text))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        before, length = common_prefixes(np.array(text), order)
        for at in order[1:]:
            a, b = text[at:], text[before[at]:]
            assert length[at] == next(k for k in range(len(text)) if a[k:k + 1] != b[k:k + 1])


def test_mix_meets_its_targets(docs, rows, none):
    got = mixing.mix_to_targets(docs).collect()
    assert len(got) == len(rows) and set(got[0].asDict()) == {*docs.columns, "words", "source_words", "source_target", "repeats"}
    words = {}
    for r in got:
        assert r.words == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.repeats <= 2
        words.setdefault(r.source, []).append(r)
    assert sum(r[0].source_target for r in words.values()) == pytest.approx(1.5 * sum(r.words for r in got))
    for own in words.values():
        assert abs(sum(r.words * r.repeats for r in own) - own[0].source_target) <= 0.02 * own[0].source_target
    key = lambda r: (r.doc_id is None, r.doc_id, r.repeats)
    assert sorted(map(key, got), key=str) == sorted(map(key, mixing.mix_to_targets(docs.repartition(3)).collect()), key=str)
    assert mixing.mix_to_targets(none).count() == 0


def test_leaks_equal_those_of_all_pairs(spark, docs, rows, none):
    rng = random.Random(8)
    long = rows[-3][1].split()
    items = [(1, " ".join(long[5000:5030])), (2, " ".join(long[80:140])), (3, prose(rng, 30)), (4, "one two"), (5, ""), (6, None), (None, "one two"),
             (7, " ".join(long[700:727] + ["other", "words"])), (2, " ".join(long[80:140]))]
    want = {(i, j) for i, t, *_ in rows for j, b in items if i is not None and j and shingles(b) and 100 * len(shingles(b) & shingles(t)) >= 80 * len(shingles(b))}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()} == want and len(want) >= 4
    assert decontaminate.contaminated(none, benchmark).count() == decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def test_template_lines_go_and_copies_stay(spark, none):
    rng = random.Random(3)
    own = [prose(rng, 12) for _ in range(20)]
    texts = [f"{t}\nRequest {i} was served by node{i}\n{prose(rng, 9)}" for i, t in enumerate(own)]
    copy = "\n".join(prose(rng, 10) for _ in range(4))
    rows = [(i, t, "en", "s", 0, "k", 1) for i, t in enumerate([*texts, *[copy] * 30, None, ""])]
    got = {r.doc_id: r.text for r in template_lines.drop_template_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, t, *_ in rows:
        assert got[i] == (t if i >= 20 else "\n".join(t.split("\n")[::2]))
    assert template_lines.drop_template_lines(none).columns == none.columns


def test_shared_passages_of_several_lines_go_and_near_copies_stay(spark):
    rng = random.Random(13)
    first, second, third = (prose(rng, 10) for _ in range(3))
    own = [(prose(rng, 14), prose(rng, 15)) for _ in range(12)]
    texts = [f"{a}\n{first}\n{second}\n\n{third}\n{b}" for a, b in own]
    page = [prose(rng, 10 + i) for i in range(12)]
    near = ["\n".join(f"edit{k} {line}" if i == k % 12 else line for i, line in enumerate(page)) for k in range(24)]
    log = "\n".join(f"Worker {i} has finished its task" for i in range(40))
    got = dict(template_lines.drop_template_lines(spark.createDataFrame(list(enumerate([*texts, *near, log])), "doc_id long, text string")).collect())
    assert [got[i] for i in range(12)] == [f"{a}\n\n{b}" for a, b in own]
    assert [got[i] for i in range(12, 37)] == [*near, log]


def test_a_leaf_has_several_templates(spark):
    rng = random.Random(14)
    names = [a + b for a in WORDS[:12] for b in WORDS[12:24]]
    kinds = ("The user account {} was locked after many failed attempts", "The user account {} gets its monthly invoice by mail", "The user account {} now belongs to another team entirely")
    own = [(prose(rng, 14), prose(rng, 15)) for _ in range(36)]
    texts = [f"{a}\n{kinds[i % 3].format(names[i])}\n{b}" for i, (a, b) in enumerate(own)]
    got = dict(template_lines.drop_template_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert [got[i] for i in range(36)] == [f"{a}\n{b}" for a, b in own]


def test_lists_of_dropped_lines_are_never_broadcast(spark):
    rng = random.Random(15)
    texts = [f"{prose(rng, 14)}\nThis notice comes with each message that we send\n{prose(rng, 15)}" for _ in range(12)]
    kept = template_lines.drop_template_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
    assert dict(kept.collect()) == {i: "\n".join(t.split("\n")[::2]) for i, t in enumerate(texts)}


def test_a_leaf_may_hold_any_number_of_unlike_lines(spark):
    rng = random.Random(34)
    log = [f"This is a report of {prose(rng, 1)} and {prose(rng, 1)} for the whole office" for _ in range(9)]
    unlike = [f"This is a {prose(rng, 9)}" for _ in range(20_000)]
    texts = ["\n".join([*unlike[i * 20:i * 20 + 20], *log[i:i + 1]]) for i in range(1000)]
    got = dict(template_lines.drop_template_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)).collect())
    assert [got[i] for i in range(1000)] == ["\n".join(unlike[i * 20:i * 20 + 20]) for i in range(1000)]


def test_secrets_must_prove_their_structure():
    # All values are made up for the test.
    number = lambda n: b"\x02" + bytes([n]) + bytes(range(1, n + 1))
    key = b"\x30" + bytes([40 + 4]) + number(20) + number(20)
    token = ".".join(urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg":"HS256","typ":"JWT"}', b'{"sub":"1"}', b"made-up-mac"))
    text = f'é password = "abc123xyz" AKIA{"Q" * 16} {"ab12" * 6} {b64encode(key).decode()} {token} token: pass'
    found = secrets.find_secrets(text)
    assert [k for k, *_ in found] == ["assign", "access", "hex", "key", "signed"]
    assert text[found[-1][1]:found[-1][2]] == token
    assert not secrets.is_key(key[:-1]) and not secrets.find_secrets("M" * 60 + " eyJhbGciOiJub.x.y")
    assert secrets.find_secrets('password: "token" : abcdefg') == []  # the shorter value is found first, and is too short


def test_openssh_and_encrypted_keys_are_found():
    # All keys are made up for the test.
    field = lambda x: len(x).to_bytes(4, "big") + x
    public = field(b"ssh-ed25519") + field(bytes(range(32)))
    key = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + b"\0\0\0\1" + field(public) + field(bytes(range(136)))
    armour = lambda name, data, headers="": f"-----BEGIN {name} PRIVATE KEY-----\n{headers}{b64encode(data).decode()}\n-----END {name} PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n"
    for text in (armour("OPENSSH", key), armour("RSA", bytes(range(64)), headers), b64encode(key).decode()):
        assert secrets.find_secrets(f"key: {text} end") == [("key", 5, 5 + len(text))]
    assert not secrets.find_secrets(armour("OPENSSH", key[:-1])) and not secrets.find_secrets(armour("RSA", bytes(range(64))))


def test_long_headers_take_no_longer_than_their_length():
    # Made up for the test: a mark of a key, and a header that never ends.
    text = "-----BEGIN RSA PRIVATE KEY-----\n" + "Comment: " + "a-b " * 250_000 + "\n x: y" * 50_000
    begun = time.process_time()
    assert secrets.find_secrets(text) == []
    assert time.process_time() - begun < 5


def test_the_next_document_is_found_whatever_the_ids(spark):
    rng = random.Random(33)
    ids = sorted({*(rng.randrange(-2**63, 2**63) for _ in range(300)), *range(5), 2**63 - 1, -2**63}, reverse=True)
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.following for r in spots.with_next(docs, 20).collect()}
    assert got == {i: f"text {j}" for i, j in zip(ids, ids[1:] + ids[:1])}


def test_mixes_take_the_same_rows_of_a_repeated_id(spark):
    docs = spark.createDataFrame([(i % 3 or None, f"{w} one two", "s") for i, w in enumerate(WORDS * 2)], "doc_id long, text string, source string")
    taken = [{(r.text, r.doc_id, r.repeats) for r in mixing.mix_to_targets(docs.repartition(n), share=0.5).collect()} for n in (1, 5)]
    assert taken[0] == taken[1]


def test_fingerprints_cover_texts_without_common_words():
    rng = random.Random(15)
    sets = lambda *texts: list(spots.signature_sets(*joined(t.encode() for t in texts)))
    words = prose(rng, 60).split()
    chinese = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(80))
    for text, edits in ((words, [" ".join([*words[:i], "edit", *words[i + 1:]]) for i in range(60)]),
                        (chinese, [chinese[:i] + "\u9f98" + chinese[i + 1:] for i in range(80)])):
        own, *changed = sets(text if isinstance(text, str) else " ".join(text), *edits)
        assert all(0.5 < spots.likeness(own, other) < 1 for other in changed)
    plain, marked = sets("red boats of the old harbour sail", "red boats “of” (the) old harbour, sail.")
    assert plain.tolist() == marked.tolist()
    assert len({s.tobytes() for s in sets("*** ---", "+++ ---", "", "a")}) == 4


def test_fingerprints_follow_the_text(docs, rows, none):
    got = {r.doc_id: r.fingerprint for r in spots.fingerprint(docs).collect()}
    assert len({got[i] for i in range(60, 65)}) == 1 and got[93 + 5] == ""
    pairs = {(r.doc_id, r.following) for r in spots.with_next(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), 10).collect()}
    ids = sorted((i for i, *_ in rows[:-2]), reverse=True)
    assert pairs == {(i, rows[j][1] or "") for i, j in zip(ids, ids[1:] + ids[:1])}
    assert spots.with_next(none).count() == spots.fingerprint(none).count() == 0
    alike = spots.similar_fingerprints(spots.fingerprint(docs)).collect()
    assert all(r.likeness >= 0.8 for r in alike)


def test_licences_are_recognised_in_other_spellings(spark, none):
    name, text = licenses.KNOWN_LICENSES[0]
    rows = [(1, "Copyright (c) 2020 Nobody\n" + text.upper().replace("SUBLICENSE", "sub-licence")), (2, "words\nreleased under the MIT licence"), (3, text[:-40]), (4, None), (5, "")]
    got = {r.doc_id: (r.whole_license, r.licenses) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (name, [name]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}
    assert licenses.scan_licenses(none).count() == 0


def test_copyright_lines_may_hold_a_plain_name(spark):
    text = licenses.KNOWN_LICENSES[0][1]
    owners = ["Copyright Jane Doe", "copyright: 2021-2024 Example Works", "© Example Works", "(c) 1999 Nobody", " * Copyright (C) Nobody"]
    rows = [(i, f"{owner}\n\n{text}") for i, owner in enumerate(owners)] + [(90, "Copyright notice of nobody\n" + text), (91, "(c) you may not\n" + text)]
    got = dict(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "whole_license").collect())
    assert got == {i: "MIT" for i in range(len(owners))} | {90: None, 91: None}


def test_licence_texts_load_from_a_zip(tmp_path):
    source = Path(licenses.__file__).parent.parent
    packed = shutil.make_archive(str(tmp_path / "packed"), "zip", source.parent, source.name)
    count = "from supportlake.llm import licenses; print(len(licenses.KNOWN_LICENSES))"
    found = subprocess.run([sys.executable, "-c", count], env=os.environ | {"PYTHONPATH": packed}, cwd=tmp_path, capture_output=True, text=True, check=True)
    assert int(found.stdout) == len(licenses.KNOWN_LICENSES) > 60


def test_whole_licence_texts_are_recognised(spark):
    files = sorted((Path(licenses.__file__).parent / "license_texts").glob("*.txt"))
    texts = {f.stem: f.read_text("utf-8") for f in files}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(texts)
    own = texts["BSD-3-Clause"].replace("the University", "Example Works").replace("THE REGENTS AND CONTRIBUTORS", "THE COPYRIGHT HOLDERS AND CONTRIBUTORS").replace("THE REGENTS OR", "THE COPYRIGHT HOLDER OR")
    rows = [*texts.items(), ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2021, Example Works\n" + own.split("\n", 1)[1]),
            ("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Example Works"))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.whole_license for r in licenses.scan_licenses(docs).collect()} == {i: name for i, (name, _) in enumerate(rows)}


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rng = random.Random(16)
    a, b, c, d = (prose(rng, 50) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (3, c), (4, c), (4, d), (5, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, a), (None, b), (3, c), (4, d), (5, ""), (5, "")], key=str)


def test_models_learn_from_labels_and_score_every_row(spark, docs, none):
    rng = random.Random(6)
    rows = []
    for i in range(500):
        bad, loud = rng.random() < 0.3, rng.random() < 0.3
        words = prose(rng, 40).split() + ["grumbor"] * bad
        rng.shuffle(words)
        rows.append((i, " ".join(w.upper() + "!!" if loud else w for w in words), "en", int(bad), int(not loud)))
    own = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")
    for fit, score, label in ((toxicity.fit_toxicity, toxicity.score_toxicity, "toxic"), (quality.fit_quality, quality.score_quality, "quality")):
        model = fit(own.select("doc_id", "text", "lang"), own, labelled.fold("doc_id", 4) != 2)
        held = score(own, model).join(own, "doc_id").where(labelled.fold("doc_id", 4) == 2).select(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int"))
        assert np.mean([r[0] for r in held.collect()]) > 0.9
        assert {0 <= r.score <= 1 for r in score(docs, model).collect()} == {True} and score(none, model).count() == 0
        constant = fit(none, own, F.lit(True))
        assert len({r.score for r in score(docs, constant).collect()}) == 1


def test_toxicity_training_reads_whole_texts():
    texts = [prose(random.Random(17), 3000) + " grumbor", "", "one two"]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 0, 0]), pa.array(texts), pa.array([7, 8, 9])], ["label", "text", "doc_id"])
    codes = [np.frombuffer(c, np.int16).reshape(-1, 3) for b in toxicity._coded(iter([batch])) for c in b.column(1).to_pylist()]
    assert [len(c) for c in codes] == [3001, 0, 2]
    assert codes[0][-1].tolist() == toxicity.word_buckets(*joined([b"grumbor"]))[0][0].tolist()


def test_thresholds_have_the_fewest_errors():
    rng = np.random.default_rng(18)
    toxic, clean = rng.integers(300, 1000, 80), rng.integers(0, 500, 90)
    cut = toxicity.best_threshold(np.bincount(toxic, minlength=1000), np.bincount(clean, minlength=1000)) * 1000
    errors = lambda c: (toxic < c).sum() + (clean >= c).sum()
    assert errors(round(cut)) == min(errors(c) for c in range(1001))
