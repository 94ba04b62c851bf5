"""Text operators on small made-up documents against plain Python."""

import hashlib
import os
import re
import tracemalloc
import zlib
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from cases import SCHEMA, documents, odd_documents, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payflow.llm import jaccard_join, language_id, license_scan, line_dedup, mixing, packing, repeated_bytes
from payflow.llm.shingles import shingle_sets

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(row):
    return tuple((v is None, v) for v in row)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for operator in (language_id.language_predictions, language_id.keep_identified, license_scan.scan_licenses,
                     line_dedup.documents_without_boilerplate, jaccard_join.one_of_each_group, mixing.mixed_documents,
                     repeated_bytes.remove_repeated_passages, lambda d: packing.pack(d, tokenizer)):
        assert operator(empty).count() == 0


def test_languages_of_one_family_are_told_apart_on_unseen_documents(spark):
    letters = {"en": "abcdefgh", "de": "efghijkl", "fr": "mnopqrst", "es": "qrstuvwx"}
    rows = [(i, prose(i, 40, letters[lang]), lang, "s") for i, lang in enumerate(list(letters) * 60)]
    rows += [(1000, None, "en", "s"), (1001, "12 !!", "en", "s"), (None, prose(7, 30, letters["fr"]), None, None)]
    found = language_id.language_predictions(documents(spark, rows)).collect()
    truth = {i: lang for i, _, lang, _ in rows}
    unseen = [r for r in found if r.held_out and r.doc_id < 1000]
    assert len(found) == len(rows) and len(unseen) > 20
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    assert sum(r.lang_pred == truth[r.doc_id] for r in unseen) >= 0.95 * len(unseen)
    assert {r.lang_pred for r in found if r.doc_id in (1000, 1001)} == {"und"}
    assert [r.lang_pred for r in found if r.doc_id is None] == ["fr"] and all(0 <= r.score <= 1 for r in found)


def test_the_training_sample_does_not_depend_on_the_order_of_rows(spark):
    rows = [(prose(i, 5), "ab"[i % 2]) for i in range(300)] + [(prose(7, 5), "b")] * 40
    samples = []
    for order, parts in ((rows, 1), (rows[::-1], 7)):
        frame = spark.createDataFrame(order, "text string, lang string").repartition(parts)
        sizes = frame.groupBy("lang").agg(F.count("*").alias("n"))
        found = language_id.training_sample(frame, sizes, 2, 60).collect()
        samples.append(sorted((r.lang, str(r.features)) for r in found))
    assert samples[0] == samples[1] and 30 < len(samples[0]) <= 60


def test_documents_stay_where_no_language_can_be_learned(spark):
    rows = [(i, prose(i, 20), None, "s") for i in range(12)] + [(20, "12 !!", None, "s"), (21, None, None, "s")]
    kept = language_id.keep_identified(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(i, None) for i in range(12)]


def test_notices_need_different_pairs_and_the_name_of_the_license(spark):
    rows = [(1, "Licensed under CC BY (CC BY 4.0)", None, None), (2, "Licensed under CC BY-NC 4.0", None, None),
            (3, "This source code form is subject to the terms of the Eclipse Public License", None, None),
            (4, "This source code form is subject to the terms of the Mozilla Public License", None, None)]
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(documents(spark, rows)).collect()}
    assert found == {1: "cc-by", 2: "cc-by,cc-by-nc", 3: "", 4: "mpl"}


def test_license_phrases_and_notices(spark):
    text = "CC-BY, cc by! All rights\nreserved. Released under the MIT license"
    rows = [(1, text, "en", "a"), (1, text, "en", "a"), (2, None, None, None), (3, "cc", None, None),
            (4, "Redistribution and use in source and also binary forms, with or without modification, are permitted", None, None), (5, "all the rights reserved; accby", None, None)]
    found = sorted(map(tuple, license_scan.scan_licenses(documents(spark, rows)).collect()), key=key)
    first = (1, 12, 3, 0, 4, "cc-by,reserved", "cc-by,mit,reserved", 1.0)
    assert found[:3] == [first, first, (2, 0, 0, None, None, "", "", 0.0)]
    assert found[3][1:7] == (1, 0, None, None, "", "") and found[5][2:7] == (0, None, None, "", "")
    assert found[4][6] == "bsd" and found[4][2] == 0


def test_every_block_has_a_slot_of_its_own_however_many_there_are(spark):
    total = 10**12 + 7
    places = spark.range(total - 5000, total).withColumn("slot", mixing.slot_of(F.col("id"), total))
    assert places.select("slot").distinct().count() == 5000
    targets = spark.createDataFrame([(1, 5000.0), (2, 1.0), (3, 0.0), (4, 9000.0), (5, 3.0)], "source_no int, target double")
    found = mixing._schedule(targets, 10).collect()
    blocks = {n: sorted(r.block for r in found if r.source_no == n) for n in range(1, 6)}
    assert blocks == {1: [*range(500)], 2: [0], 3: [], 4: [*range(900)], 5: [0]}
    first = sorted(found, key=lambda r: r.slot)[:140]
    assert 45 <= sum(r.source_no == 1 for r in first) <= 55  # every stretch has the target shares


def test_indented_lines_are_the_same_line(spark):
    rows = [(i, f"{prose(i, 5)}\n{chr(9) * (i % 2)}about this site \n{prose(i + 100, 5)}", "en", f"site{i}") for i in range(14)]
    found = line_dedup.remove_spread_lines(documents(spark, rows)).collect()
    assert sum("about this site" in r.text for r in found) == 1


def test_only_lines_spread_over_sites_go_and_stay_once(spark):
    rows = [(i, f"{prose(i, 5)}\nshare this page \n{prose(i + 100, 5)}", "en", f"site{i % 12}") for i in range(24)]
    rows += [(100 + i, prose(500, 9) + "\n" + prose(501, 9), "en", f"site{i}") for i in range(12)]  # a copied document
    rows += [(200 + i, f"{prose(i + 900, 5)}\nnine sites", "en", f"site{i}") for i in range(9)] + [(300, None, None, None)]
    found = {r.doc_id: r for r in line_dedup.remove_spread_lines(documents(spark, rows)).collect()}
    assert len(found) == len(rows) and found[300].text is None
    for i, text, _, _ in rows[:-1]:
        expected = text.replace("\nshare this page ", "") if 0 < i < 24 else text
        assert found[i].text == expected and found[i].size == "extra"


def test_whole_footers_and_lines_between_blank_ones_go(spark):
    footer = "\n\nabout us\nterms of use\ncontact\n\nshare\n\n"
    rows = [(i, prose(i, 5) + footer + prose(i + 100, 5), "en", f"site{i}") for i in range(12)]
    rows += [(100 + i, rows[3][1], "en", f"site{i}") for i in range(40)]  # copies do not hide it
    menu = "our menu\n"  # of one site, one page of which others copied
    rows += [(200 + i, menu + prose(i + 300, 5), "en", "site0") for i in range(5)]
    rows += [(300 + i, menu + prose(300, 5), "en", f"site{i}") for i in range(12)]
    found = {r.doc_id: r.text for r in line_dedup.remove_spread_lines(documents(spark, rows)).collect()}
    for i, text, _, _ in rows:
        assert found[i] == (text.replace(footer, "\n\n\n\n") if 0 < i < 200 else text)


def similar(rows, size=4, percent=85):
    sets = []
    for _, text, _, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [[rows[j][0] for j in range(len(rows)) if group[j] == g and rows[j][0] is not None] for g in group]
    return [(row[0], len(s), min(own, default=None)) for row, s, own in zip(rows, sets, ids, strict=True)]


def test_many_short_texts_of_one_template_stay_apart_in_little_memory():
    rows, common = [], [f"word{k}" for k in range(3)]
    rng = np.random.default_rng(4)
    for number in range(20_000):
        rows.append((number, " ".join([*common, *(f"w{k}" for k in rng.integers(0, 500, 4)), *common])))
    sets = list(shingle_sets([text for _, text in rows], 4))
    group = pd.DataFrame({"set_id": range(len(rows)), "tokens": [own.tobytes() for own in sets]})
    tracemalloc.start()
    links = jaccard_join._links(Fraction("0.85"))(group)
    assert tracemalloc.get_traced_memory()[1] < 300 << 20 and len(links) < 100
    tracemalloc.stop()


def test_similar_documents_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(r.doc_id, r.text, r.lang, r.source) for r in odd_documents(spark).collect()]
    for group in range(12):
        base = prose(group, 120).split()
        for copy in range(8):
            words = list(base)
            for at in rng.integers(0, len(words), rng.integers(0, 9)):
                words[at] = f"edit{at}"
            rows.append((1000 - group * 8 - copy, " ".join(words).upper() if copy == 3 else " ".join(words), "en", "s"))
    shared = prose(77, 60)  # a common passage alone links nothing
    rows += [(2000 + i, f"{shared} {prose(3000 + i, 50)}", "en", "s") for i in range(80)]
    docs = documents(spark, rows)
    found = [tuple(r)[1:4] for r in jaccard_join.similar_documents(docs).collect()]
    expected = similar(rows)
    assert sorted(found, key=key) == sorted(expected, key=key)
    kept = [r.doc_id for r in jaccard_join.one_of_each_group(docs).collect()]
    expected = similar(rows, 5, 80)
    assert len(kept) == len({c for _, n, c in expected if n}) + sum(n == 0 for _, n, _ in expected)


def test_sets_with_only_a_passage_in_common_do_not_meet(spark):
    # Sets 1 and 2 share 7 of their 16 first tokens, 3 and 4 share 8; 5 is much larger; 6 is a node of many sets.
    visits = [(token, leaf, 100) for leaf in (1, 2) for token in range(7)] + [(10 + token, leaf, 100) for leaf in (3, 4) for token in range(8)]
    visits += [(10, 5, 200), (0, 6, None)]
    found = jaccard_join.meeting_nodes(spark.createDataFrame(visits, "token long, leaf long, n long"), 0.85)
    assert sorted(map(tuple, found.collect())) == [(1, 6), (2, 6), (3, 4)]


def test_a_copy_with_a_fifth_more_words_is_left_out(spark):
    text = prose(1, 100)
    docs = documents(spark, [(1, text, "en", "a"), (2, f"{text} {prose(2, 20)}", "en", "b"), (3, prose(3, 100), "en", "a")])
    assert sorted(r.doc_id for r in jaccard_join.one_of_each_group(docs).collect()) == [1, 3]


def test_texts_stay_in_place_while_copies_are_left_out(spark):
    kept = jaccard_join.one_of_each_group(documents(spark, [(k, prose(k % 3, 60), "en", "a") for k in range(6)]))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_repeated_passages_match_brute_force(spark):
    passage = prose(5, 90)
    rows = [(i, f"{prose(i + 50, 20 * i)} {passage[i:len(passage) - 9 * i]} {prose(i + 80, 30)} é{'ü' * i}", "en", "s") for i in range(14)]
    rows += [(r.doc_id, r.text, None, None) for r in odd_documents(spark).collect()] + [(90, "ab" * 400, None, None), (91, "x" * 199, None, None)]
    texts, places = [(t or "").encode() for _, t, _, _ in rows], {}
    for text in texts:
        for i in range(len(text) - 199):
            places[text[i:i + 200]] = places.get(text[i:i + 200], 0) + 1
    expected = []
    for (doc_id, *_), text in zip(rows, texts, strict=True):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if places[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append((doc_id, len(text), runs, hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()))
    found = [(r.doc_id, r.n_bytes, len(r.spans), hashlib.sha256(r.kept).hexdigest())
             for r in repeated_bytes.remove_repeated_passages(documents(spark, rows)).collect()]
    assert sorted(found, key=key) == sorted(expected, key=key)


def test_mix_reaches_its_targets(spark):
    rows = [(i, prose(i, 5 + i % 40), "en", [None, "a", "b", "c", "c", "c"][i % 6]) for i in range(300)]
    rows += [(None, None, None, "empty"), (5, prose(5, 9), "en", "a"), (5, prose(5, 9), "en", "a")]
    found = mixing.mix(documents(spark, rows), block_words=64).collect()
    sizes, taken, target = {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert len(found) == len(rows) and all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1e-6
    # a, b, c, empty, NULL weigh 5, 2, 1, 5, 2: all but c stop at twice their size, and c gets the rest.
    assert all(target[s] == 2 * sizes[s] for s in ("a", "b", "empty", None))
    assert target["c"] == pytest.approx(1.5 * sum(sizes.values()) - 2 * sum(sizes[s] for s in ("a", "b", None)))


def test_mix_is_interleaved_by_its_schedule(spark):
    rows = [(i, prose(i, 50), "en", "abc"[i % 3]) for i in range(300)] + [(900, "one word more", "en", "tiny")]
    docs = documents(spark, rows)
    slots = {r.doc_id: list(r.slots or []) for r in mixing.mix(docs).collect()}
    mixed = mixing.mixed_documents(docs).collect()
    order = [slots[r.doc_id].pop(0) for r in mixed if r.source != "tiny"]
    assert order == sorted(order) and {r.source for r in mixed[:len(mixed) // 2]} >= {"a", "b", "c"}
    first, second = (at for at, r in enumerate(mixed) if r.source == "tiny")  # both copies begin in the same slot
    assert second - first > len(mixed) / 4


def test_targets_below_every_limit_follow_the_weights(spark):
    sizes = spark.createDataFrame([("a", 600), ("b", 500), ("c", 300), ("c", 100)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, weights=(3, 2, 1), share=1.0).collect()}
    assert found == pytest.approx({"a": 750, "b": 500, "c": 250})


def test_packing_holds_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(r.doc_id, r.text, None, None) for r in odd_documents(spark).collect()]
    rows += [(100 + i, prose(i, 40 * i, "aeiounrst") + " Don't, STOP... ÉÀ ΣΑΣ 12.5 <|endoftext|>", None, None) for i in range(40)]
    tokenizer, expected = Tokenizer.from_file(path), []
    for doc_id, text, _, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected += [(doc_id, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()), len(ids))
                     for at in range(0, len(ids), 4096)]
    found = packing.pack(documents(spark, rows), path).collect()
    assert sorted((tuple(r)[:5] for r in found), key=key) == sorted(expected, key=key)
    sequences = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    total = sum(sequences.values())
    assert max(sequences.values()) <= 4096 and len(sequences) <= total // 4096 + 3


def test_sequences_follow_the_stored_order_and_keep_copies_apart(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i % 3000, "word " * (100 + 16 * (i % 10)), "en", "a") for i in range(6000)]
    places = {}
    found = packing.pack(documents(spark, rows), path).collect()
    last = max(r.sequence_id for r in found)
    for r in found:
        places.setdefault(r.doc_id, []).append(r.sequence_id / last)
    assert {r.sequence_id for r in found} == set(range(last + 1))
    # Patterns used once or twice fit no order, and are few.
    off = sorted(max(abs(min(at) - doc_id / 6000), abs(max(at) - doc_id / 6000 - 0.5)) for doc_id, at in places.items())
    assert off[len(off) * 9 // 10] < 0.2
    assert sum(max(at) - min(at) < 0.1 for at in places.values()) < len(places) / 100


def test_cutting_patterns_serve_the_demand_with_little_waste():
    demand = {s: (s * 37) % 50 + 1 for s in range(3, 250, 4)}
    plan = packing.cutting_patterns(demand, 256)
    served = {}
    for pattern, times in plan:
        assert sum(s * n for s, n in pattern.items()) <= 256
        for s, n in pattern.items():
            served[s] = served.get(s, 0) + n * times
    assert served == demand
    long = sum(n for s, n in demand.items() if s > 128)  # no two of these share a sequence
    least = max(long, -(-sum(s * n for s, n in demand.items()) // 256))
    assert sum(times for _, times in plan) <= 1.05 * least + 2


def test_a_very_long_word_is_one_word():
    from payflow.llm.shingles import PIECE, shingle_sets
    for length in (PIECE - 1, PIECE, PIECE + 1, 3 * PIECE):
        word = "Ab" * (length // 2) + "c" * (length % 2)
        alone, later, other = shingle_sets([f"{word} b c d", f"x {word.lower()} b c d", f"{word}x b c d"], 4)
        assert (len(alone), len(later), len(other)) == (1, 2, 1)
        assert set(alone) <= set(later) and set(alone) != set(other)
