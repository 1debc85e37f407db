"""Text operators against brute-force versions on small rows that the tests build.  All texts,
credentials and licence lines here are made up."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lendwise.llm import (bpe, cross_parsing, decontamination, licence_index, line_windows, order_minhash, ppm,
                          secret_scan, shipping, syncmers, toxicity)

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = ["", None, "   \n\n", "!!! ???", "Über Straße, ÉCOLE 12", "x", "a b", "word " * 3000, "emoji \U0001F600 end"]


def fold(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def prose(seed, n, vocabulary=400):
    r = random.Random(seed)
    return " ".join(f"w{w}x" for w in r.choices(range(vocabulary), k=n))


def table(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values()), "extra") for i, t in enumerate(texts)]
    kinds = "".join(f", {k} string" for k in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}, id string")


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_fingerprints_compare_with_edits_and_next(spark):
    texts = [*ODD, *(prose(i, 60) for i in range(30)), prose(3, 60)]
    found = by_id(syncmers.compare_with_edits(table(spark, texts)))
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        t, following = t or "", texts[(i + 1) % len(texts)] or ""
        half = len(t) // 2
        edited = t[:len(t) - half] + following[:half]
        assert found[i]["n_chars"] == len(t)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i]["near_edited"] <= 1 and 0 <= found[i]["near_next"] <= 1
    assert found[len(ODD) + 3]["fingerprint"] == found[len(texts) - 1]["fingerprint"] != found[len(ODD)]["fingerprint"]
    assert found[15]["near_edited"] > 0.25 > found[15]["near_next"]


def test_half_replaced_texts_without_blanks_are_half_alike(spark):
    r = random.Random(7)
    texts = ["".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(400)) for _ in range(3)]
    for row in by_id(syncmers.compare_with_edits(table(spark, texts))).values():
        assert row["near_edited"] == pytest.approx(0.5, abs=0.12) and row["near_next"] < 0.05


def test_repeated_lines_of_long_texts_go_in_seconds(spark):
    text = "\n".join(f"line {i}" for i in range(100_000))
    started = time.monotonic()
    found = by_id(line_windows.without_repeats(table(spark, [text, text + "\nend", "\n".join(["same"] * 100_000)]), removed_col="gone"))
    assert time.monotonic() - started < 60
    assert [found[i]["text"] for i in range(3)] == [text, "end", "same"]


def test_repeated_line_windows_go_once_seen(spark):
    passage = "one\ntwo\nthree\nfour"
    texts = [f"a\n{passage}\nb", f"c\n{passage}\nd", "one\ntwo", "one\ntwo", f"{passage}\nq\n{passage}", None, "", "\n\n\n\n", "\n\n\n"]
    found = by_id(line_windows.without_repeats(table(spark, texts), removed_col="gone"))
    assert [found[i]["text"] for i in range(9)] == [texts[0], "c\nd", "one\ntwo", "", "q", None, "", "\n\n\n\n", "\n\n\n"]
    assert [found[i]["gone"] for i in range(9)] == [0, 4, 0, 2, 8, 0, 0, 0, 0]


def test_secret_spans_equal_python_matches(spark):
    texts = [*ODD, 'é password = "abc123" token: x secret: token: abcdefgh', "AKIA" + "A1B2" * 4 + " AKIAshort", "0123456789abcdef" * 3,
             "API_KEY=ab.cd-ef/gh, apikey='123456'", "key q7Xz9LmP2vR8tYw3KdF6 here"]
    found = by_id(secret_scan.find_secrets(table(spark, texts)))
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, t in enumerate(texts):
        want = [("assign", m.start(), m.end()) for m in assign.finditer(t or "") if len(m[2]) >= 6]
        want += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t or "") if len(m[0]) >= 20]
        want += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", t or "") if len(m[0]) >= 24]
        got = [(s["kind"], s["start"], s["end"]) for s in found[i]["spans"] if s["kind"] != secret_scan.MODEL_KIND]
        assert got == sorted(want, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_unlabelled_random_strings_are_found(spark):
    # Made-up credentials: random letters and digits, one labelled and one bare in every text.
    r, letters = random.Random(8), "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    parts = ["get", "user", "account", "Balance", "monthly", "Report", "index", "value", "config", "Handler", "table2", "v3"]
    names = ["_".join(r.choices(parts, k=4)) for _ in range(500)]
    bare = ["".join(r.choices(letters, k=24)) for _ in names]
    texts = [f"token={''.join(r.choices(letters, k=24))} {name} {b}" for name, b in zip(names, bare)]
    found = by_id(secret_scan.find_secrets(table(spark, texts)))
    values = [{s["value"] for s in found[i]["spans"] if s["kind"] == secret_scan.MODEL_KIND} for i in range(500)]
    assert sum(b in v for b, v in zip(bare, values)) > 450
    assert not any(name in v for name, v in zip(names, values))


def test_long_texts_take_time_in_proportion(spark):
    text = " ".join(f"identifier_number_{i}" for i in range(100_000)) + " password=abcdef1"
    spans = by_id(secret_scan.find_secrets(table(spark, [text])))[0]["spans"]
    assert [(s["kind"], s["end"]) for s in spans] == [("assign", len(text))]


def test_licence_phrases_and_templates(spark):
    texts = [*ODD, "All RIGHTS, reserved. cc-by all rights reserved", "x Licensed under the Apache License, Version 2.0. y", "cc", *["plain text"] * 30]
    found = by_id(licence_index.find_licences(table(spark, texts)))
    assert (found[9]["n_base"], found[9]["first_word"], found[9]["last_word"], found[9]["base_labels"]) == (3, 0, 5, "cc-by,reserved")
    assert (found[10]["base_labels"], found[10]["labels"], found[10]["score"]) == ("", "apache-2.0", 1.0)
    assert all(found[i]["n_words"] == len(WORD.findall(fold(t))) for i, t in enumerate(texts))


def test_sentences_with_licence_words_get_no_label(spark):
    texts = ["The novel passed into the public domain last year.", "Entry is open with or without fee waivers.",
             "The gym is free of charge to any person over 60.", "He sold source and binary forms.", "The MIT License is short."]
    assert {r["labels"] for r in licence_index.find_licences(table(spark, texts)).collect()} == {""}


def test_licence_labels_equal_brute_force(spark):
    r, texts = random.Random(11), list(ODD)
    for _ in range(150):  # passages with words changed, cut off or left out
        words = []
        for _, passage, _ in r.sample(licence_index.PASSAGES, 2):
            own = WORD.findall(fold(passage))
            for i in r.sample(range(len(own)), r.randrange(len(own) // 2)):
                own[i] = r.choice(["the", "software", "license", "other"])
            words += prose(r.random(), 3).split() + own[r.choice([0, 0, 1, 4]):]
        texts.append(" ".join(words))
    split = [WORD.findall(fold(t)) for t in texts]
    used = Counter(w for words in split for w in set(words))
    weight = lambda w: 1 + math.log((len(texts) + 1) / (used[w] + 1))
    phrases = [(label, text.split()) for text, label in licence_index.PHRASES.items()]
    passages = [(label, WORD.findall(fold(text)), WORD.findall(fold(key))) for label, text, key in licence_index.PASSAGES]
    found = by_id(licence_index.find_licences(table(spark, texts)))
    for i, words in enumerate(split):
        places = [(at, label) for label, p in phrases for at in range(len(words)) if words[at:at + len(p)] == p]
        labels = {label for _, label in places}
        score = float(bool(labels))
        for label, passage, key in passages:
            key_at = next(k for k in range(len(passage)) if passage[k:k + len(key)] == key)
            whole = sum(map(weight, passage))
            for at in range(len(words)):
                if words[at:at + len(key)] == key:
                    start = at - key_at
                    share = sum(weight(w) for j, w in enumerate(passage) if 0 <= start + j < len(words) and words[start + j] == w) / whole
                    if share >= licence_index.MIN_SHARE:
                        labels.add(label)
                        score = max(score, share)
        assert (found[i]["n_base"], found[i]["labels"]) == (len(places), ",".join(sorted(labels)))
        assert found[i]["score"] == pytest.approx(score)


def test_every_licence_of_a_file_is_found(spark):
    whole = ". ".join(text for _, text, _ in licence_index.PASSAGES)
    found = by_id(licence_index.find_licences(table(spark, [whole, *["plain text"] * 30])))
    assert found[0]["labels"] == ",".join(sorted({label for label, _, _ in licence_index.PASSAGES} | {"cc-by", "gpl"}))


def test_licences_that_most_files_carry_are_found(spark):
    found = by_id(licence_index.find_licences(table(spark, ["Released under the MIT License"] * 3 + ["plain text"])))
    assert [found[i]["labels"] for i in range(4)] == ["mit"] * 3 + [""]


def test_near_duplicates_form_classes(spark):
    base = [prose(i, 300, 5000) for i in range(12)]
    near = base[0].split()
    near[100] = "changed"
    far = base[1].split()
    far[::8] = ["other"] * len(far[::8])
    texts = [*base, base[0], " ".join(near), " ".join(far), base[2], None, None, "", "one two", "one two"]
    found = by_id(order_minhash.near_duplicate_classes(table(spark, texts)))
    classes = [found[i]["class_id"] for i in range(len(texts))]
    assert classes == [*range(12), 0, 0, 14, 2, 16, 17, 18, 19, 19]
    assert found[0]["class_size"] == 3 and {i for i in found if not found[i]["keep"]} == {12, 13, 15, 20}
    assert order_minhash.one_of_each(table(spark, texts)).count() == len(texts) - 4


def test_classes_connect_all_similar_candidates(spark):
    import numpy as np
    import pyarrow as pa
    r, texts = random.Random(5), []
    for series in range(40):
        words = prose(series, 300, 5000).split()
        for revision in range(12):
            for i in r.sample(range(300), 6):
                words[i] = f"r{series}x{revision}x{i}"
            texts.append(" ".join(words))
    runs = list(order_minhash._runs_of(pa.array(texts)))
    bands = order_minhash.sketch(np.concatenate(runs), np.cumsum([0, *map(len, runs)]))
    smallest = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a - a % 12, a):
            shared = order_minhash.common_in_order(runs[a], runs[b], 300) if (bands[a] == bands[b]).any() else 0
            if shared >= 0.8 * (len(runs[a]) + len(runs[b]) - shared):
                low, high = sorted((smallest[a], smallest[b]))
                smallest = [low if x == high else x for x in smallest]
    found = by_id(order_minhash.near_duplicate_classes(table(spark, texts)))
    assert [found[i]["class_id"] for i in range(len(texts))] == smallest


def test_similar_texts_are_found_among_all_pairs(spark):
    import numpy as np
    import pyarrow as pa
    r, texts = random.Random(6), []
    for group in range(30):
        base = prose(1000 + group, 150, 5000).split()
        for _ in range(8):
            words = [w for w in base if r.random() > 0.004]
            for _ in range(r.randrange(4)):
                words[r.randrange(len(words))] = f"n{r.randrange(10**9)}"
            texts.append(" ".join(words))
    runs = list(order_minhash._runs_of(pa.array(texts)))
    similar = []
    for a in range(len(texts)):
        for b in range(a - a % 8, a):
            shared = order_minhash.common_in_order(runs[a], runs[b], 200)
            if shared >= 0.8 * (len(runs[a]) + len(runs[b]) - shared):
                similar.append((a, b))
    found = by_id(order_minhash.near_duplicate_classes(table(spark, texts)))
    together = [found[a]["class_id"] == found[b]["class_id"] for a, b in similar]
    assert len(similar) > 100 and np.mean(together) >= 0.99


def test_alignment_equals_longest_common_subsequence():
    import numpy as np
    r = random.Random(4)
    for _ in range(200):
        a, b = ([r.randrange(6) for _ in range(r.randrange(1, 25))] for _ in "ab")
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert order_minhash.common_in_order(np.array(a), np.array(b), 30) == best[-1][-1]


def test_languages_are_told_apart(spark):
    sound = {"aa": "ba do ki lu mo", "bb": "stra gren pfil woch tz"}
    r = random.Random(1)
    lang = [("aa", "bb")[i % 2] for i in range(200)]
    texts = ["".join(r.choices(sound[k].split(), k=40)) + " " + "".join(r.choices(sound[k].split(), k=30)) for k in lang]
    texts, lang = texts + [None, "", "123 !!"], lang + [None, None, "aa"]
    found = by_id(cross_parsing.learn_and_identify(table(spark, texts, lang=lang)))
    assert [found[i]["lang_pred"] for i in range(203)] == lang[:200] + ["und"] * 3
    nothing = cross_parsing.learn_and_identify(table(spark, texts, lang=[None] * 203))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_languages_of_long_documents_are_learned(spark):
    r = random.Random(2)
    texts = [" ".join(r.choices(("badokilu", "lumodoba", "kimo") if i % 2 else ("stragren", "pfilwotz", "wochtz"), k=3500 if i % 2 else 50)) for i in range(24)]
    found = by_id(cross_parsing.learn_and_identify(table(spark, texts, lang=["bb", "aa"] * 12)))
    assert [found[i]["lang_pred"] for i in range(24)] == ["bb", "aa"] * 12


def test_reference_documents_are_chosen_at_every_size():
    for n in (1, 150, 151, 10**6, 10**9, 10**13):
        chosen = (cross_parsing.highest_chosen(n) + 2**63 + 1) / 2**64 * n
        assert math.isclose(chosen, min(n, 150), rel_tol=1e-3)


@pytest.mark.parametrize("limits", [{}, {"MAX_ENTRIES": 10, "MAX_FREQUENT": 10, "CHUNK": 50}])
def test_byte_model_equals_plain_prediction_by_partial_matching(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ppm, name, value)
    if limits:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    texts = [*ODD[:7], *(prose(i, 30, 50) for i in range(25))]
    found = by_id(ppm.learn_and_score(table(spark, texts)))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    learned = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5 != 1]
    seen = defaultdict(Counter)
    for t in learned:
        line = b"\xff" * 4 + fold(t).encode() + b"\xff"
        for i in range(4, len(line)):
            for k in range(5):
                seen[line[i - k:i]][line[i]] += 1
    tokens = re.compile("[^\x20\x09-\x0D]+")
    words = Counter(w for t in learned for w in [*tokens.findall(fold(t)), None])
    total = sum(words.values())

    def log10(context, byte):
        out, named = 0.0, set()
        for k in range(4, -1, -1):
            left = {b: n for b, n in seen[context[4 - k:]].items() if b not in named}
            if not left:
                continue
            whole = sum(left.values()) + len(left)
            if byte in left:
                return out + math.log10(left[byte] / whole)
            out += math.log10(len(left) / whole)
            named |= set(left)
        return out - math.log10(256 - len(named))

    for i, t in enumerate(texts):
        line = b"\xff" * 4 + fold(t).encode() + b"\xff"
        own = [*tokens.findall(fold(t)), None]
        base = sum(math.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1))) for w in own)
        assert found[i]["score"] == pytest.approx(sum(log10(line[j - 4:j], line[j]) for j in range(4, len(line))))
        assert found[i]["base_score"] == pytest.approx(base)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(own), sum(words[w] > 0 for w in own), total)


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    r = random.Random(9)
    texts = [*ODD, "a<|endoftext|> b", "it's we'll  \t\n x", "e" * 700, *("".join(r.choices("abe t'éあ́ 19\n", k=60)) for _ in range(300))]
    found = by_id(bpe.encode_documents(table(spark, texts), bpe.read_definition(path), with_ids=True))
    for i, t in enumerate(texts):
        want = library.encode(t or "", add_special_tokens=False).ids
        assert found[i]["ids"] == want and found[i]["n_tokens"] == len(want)
        assert found[i]["decoded_sha256"] == hashlib.sha256((t or "").encode()).hexdigest()


@pytest.mark.parametrize("limits", [{}, {"MAX_BROADCAST_WINDOWS": 0, "MAX_BITS": 64}])
def test_benchmark_words_equal_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(decontamination, name, value)
    items = [prose(90, 25), prose(91, 10), "Only Four Words Here", "ÉCOLE 12", None, "", prose(90, 25), "Ο Β Γ Σ"]
    texts = [*ODD, "Ο.Β.Γ.Σ.", prose(1, 50) + " " + prose(90, 25).upper() + " " + prose(2, 20), "so only, four WORDS here; " * 3, prose(91, 9), prose(5, 80)]
    found = by_id(decontamination.contamination(table(spark, texts), table(spark, items).withColumnRenamed("doc_id", "item_id")))
    windows = defaultdict(set)
    for i, t in enumerate(items):
        w = WORD.findall(fold(t))
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[k:k + 10])].add(str(i))
    for i, t in enumerate(texts):
        w = WORD.findall(fold(t))
        hit, got = set(), set()
        for k in range(len(w)):
            for n in range(1, 11):
                if k + n <= len(w) and tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    got |= windows[tuple(w[k:k + n])]
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(w), len(hit), sorted(got))
    clean = decontamination.drop_contaminated(table(spark, texts), table(spark, items).withColumnRenamed("doc_id", "item_id"))
    assert {r["doc_id"] for r in clean.collect()} == {i for i in found if not found[i]["n_hit"]}


def test_toxic_documents_are_found_in_held_out_rows(spark):
    r = random.Random(3)
    toxic = [int(i % 8 == 0) for i in range(600)]
    texts = [prose(i, 40) + (" " + r.choice(["grobnik", "zlurp", "fnarg"]) + r.choice(["", "en", "ig"]) if y else "") for i, y in enumerate(toxic)]
    labels = spark.createDataFrame([(i, y) for i, y in enumerate(toxic)] + [(9999, 1), (3, None)], "doc_id long, toxic int")
    found = by_id(toxicity.learn_and_score(table(spark, [*texts, None, ""]), labels))
    held_out = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum((found[i]["score"] >= 0.5) == bool(toxic[i]) for i in held_out) >= 0.95 * len(held_out)
    assert found[600]["score"] == found[601]["score"] < 0.5


def test_workers_keep_the_models_of_one_operator():
    class Shared:  # stands for a broadcast variable
        value = {"en": b"some text"}

    built = shipping.cached(cross_parsing._parsers, Shared)
    shipping.release_others("lendwise.llm.cross_parsing")
    assert shipping.cached(cross_parsing._parsers, Shared) is built
    shipping.release_others("lendwise.llm.order_minhash")
    assert shipping.cached(cross_parsing._parsers, Shared) is not built


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [], lang=[]).withColumn("item_id", F.col("doc_id"))
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (syncmers.compare_with_edits(none), toxicity.learn_and_score(none, labels), line_windows.without_repeats(none),
                   secret_scan.find_secrets(none), licence_index.find_licences(none), order_minhash.near_duplicate_classes(none),
                   cross_parsing.learn_and_identify(none), ppm.learn_and_score(none), decontamination.contamination(none, none),
                   bpe.encode_documents(none, bpe.read_definition())):
        assert result.count() == 0
