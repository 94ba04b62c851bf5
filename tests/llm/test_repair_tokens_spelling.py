"""Conversation repair, token files and spelling variants on small made-up rows against plain Python."""

import os
import random
from collections import Counter
from glob import glob

import pyarrow.parquet as pq
from cases import SCHEMA, documents, odd_documents, prose
from tokenizers import Tokenizer

from payflow.llm import spelling_variants as spelling
from payflow.llm import token_files
from payflow.llm.conversation_repair import ENDS, cheapest_script, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, place string"


def cheapest_by_layers(turns):
    """The cheapest repair, found turn by turn for every last speaker instead of by search."""
    def grown(layer):
        for _ in range(4):
            for last, (cost, script) in list(layer.items()):
                letter, after = ("I", 3) if last == 2 else ("H", 2)
                layer[after] = min(layer.get(after, (999, "")), (cost + 3, script + letter))
        return layer

    layer = {0: (0, "")}
    for turn in turns:
        new = {}
        for last, (cost, script) in grown(layer).items():
            speaker, more = int(last == 2), 3 * turn.isupper()
            ways = [("D", 4, last)]
            if turn != "D":
                kept = turn.lower() == "ua"[speaker]
                ways.append(("K" if kept else "RS"[speaker], more + 3 * (not kept), 2 + speaker))
                ways += [("K", more, 1)] if turn.lower() == "s" and last == 0 else []
            for letter, price, after in ways:
                new[after] = min(new.get(after, (999, "")), (cost + price, script + letter))
        layer = new
    return min(best for last, best in grown(layer).items() if last in ENDS)


def test_search_finds_the_cheapest_and_first_repair():
    rng = random.Random(5)
    for length in [*range(14)] * 40 + [32] * 20:
        turns = "".join(rng.choices("suaxSUAXD", k=length))
        assert cheapest_script(turns) == cheapest_by_layers(turns), turns


def test_repaired_turns_and_reports(spark):
    long = [(9, t, "assistant" if t % 2 else "user", f"Turn {t}.", None) for t in range(150) if t not in (70, 101)]
    rows = [  # made-up chats
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello!", "x"), (2, 0, "system", "Be kind.", None), (2, 3, "assistant", "Yes.", None),
        (3, None, "user", "a", None), (3, None, "user", " \t", None), (4, 5, None, None, None), (None, 1, "user", "Hm?", None), (None, 1, "user", "Hm?", None)]
    reports, turns = repair_conversations(spark.createDataFrame(rows + long, TURNS))
    found = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[2] == (2, 0, 0, 0, 1, 3, "KIK")
    assert found[3] == (0, 1, 0, 1, 1, 8, "DD")
    assert found[4] == (0, 1, 0, 0, 0, 4, "D")
    assert found[None] == (0, 0, 1, 0, 1, 7, "KDI")
    kinds = "".join("a" if t % 2 else "u" for t in range(150) if t not in (70, 101))
    assert (found[9][5], found[9][6]) == (lambda c, s: (c, s.translate(str.maketrans("HIRS", "IIRR"))))(*cheapest_by_layers(kinds))
    texts = {}
    for row in sorted(turns.collect(), key=lambda r: (r.place, r.part)):
        texts.setdefault(row.conv_id, []).append((row.role, row.text))
    assert texts[1] == [("user", "Hi."), ("assistant", "Hello!")]
    assert texts[2] == [("system", "Be kind."), ("user", ""), ("assistant", "Yes.")]
    assert 3 not in texts and 4 not in texts
    assert [role for role, _ in texts[9]] == ["user", "assistant"] * (len(texts[9]) // 2)
    empty = repair_conversations(spark.createDataFrame([], TURNS))
    assert [part.count() for part in empty] == [0, 0]


def test_token_files_return_every_id_and_can_be_read_in_part(spark, workdir):
    path, vocabulary = f"{workdir}/tokens", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = [(r.doc_id, r.text, r.lang, r.source) for r in odd_documents(spark).collect()]
    odd += [(90, " " * 20_000 + "x", None, None), (91, "<|endoftext|>  it's\n 12　é", None, None)]
    token_files.write_token_files(documents(spark, odd), vocabulary, path)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    expected = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for _, text, _, _ in odd]
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert sorted((r.tokens for r in found)) == sorted(expected)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]
    assert all(r.n_tokens == len(r.tokens) for r in found)
    one = token_files.read_token_files(spark, path).filter("doc_id = 91").select("tokens").collect()
    assert [r.tokens for r in one] == [expected[-1]]
    for file in glob(f"{path}/*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {group.column(k).path_in_schema: group.column(k) for k in range(group.num_columns)}
        assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
        assert "DELTA_BINARY_PACKED" in columns["start_in_file"].encodings and columns["doc_id"].has_column_index


def test_token_files_of_no_documents(spark, workdir):
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), f"{workdir}/none")
    assert token_files.read_token_files(spark, f"{workdir}/none").count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_variants_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LEAF_WORDS", 40)  # several leaves for each length
    rng = random.Random(8)
    words = [w for w in prose(4, 1500, "abcé").split() if len(w) > 3]
    texts = [" ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=300)) for _ in range(40)]
    rows = [(k, text.upper() if k == 3 else text, "en", "s") for k, text in enumerate(texts)] + [(99, None, None, None), (100, "12 ! Ж", None, None)]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    uses = Counter(w for _, text, _, _ in rows if text for w in text.translate(str.maketrans(upper, upper.lower())).split() if w[0].isalpha() and w != "Ж")
    uses = {w: n for w, n in uses.items() if n >= 2 and len(w) >= 4}
    near = {w: [v for v in uses if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in uses}
    forms = {w: best for w, found in near.items() if found and uses[best := min(found, key=lambda v: (-uses[v], v))] >= 2 * uses[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    expected = {(w, forms.get(w), root(w), n, len(near[w]), uses.get(forms.get(w))) for w, n in uses.items()}
    found = spelling.spelling_variants(documents(spark, rows), min_length=4, min_uses=2, ratio=2).collect()
    assert len(found) == len(expected) > 200 and set(map(tuple, found)) == expected
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
