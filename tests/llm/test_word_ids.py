"""Word-by-word tokenizing gives what the tokenizer gives for the whole text."""

import json
import os
import random
from array import array

from tokenizers import Tokenizer

from payflow.llm.packing import WordIds


def test_words_and_whole_texts_have_the_same_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    letters = "abcdeosttzzz'''..,,!-_ßéöäñжйяЖÉΣσς漢字é 12９ \x1c\x85<|>İı"
    draw = random.Random(1)
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(2000)]
    texts += ["", "a" * 5000, "<|endoftext|> x<|startoftext|>.", "it's we'll' don't. 's", "aaaa aaa aaaaaaa ababab."]
    tokenizer = Tokenizer.from_file(path)
    whole = [array("I", tokenizer.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    assert WordIds(path).ids(texts) == whole


def test_a_vocabulary_that_makes_a_token_from_two_pairs(tmp_path):
    vocab = {t: n for n, t in enumerate(["a", "b", "c", "c</w>", "ab", "bc</w>", "abc</w>", "a</w>", "b</w>"])}
    model = {"type": "BPE", "vocab": vocab, "merges": [["a", "b"], ["b", "c</w>"], ["ab", "c</w>"], ["a", "bc</w>"]],
             "end_of_word_suffix": "</w>", "dropout": None, "unk_token": None, "continuing_subword_prefix": None, "fuse_unk": False, "byte_fallback": False}
    path = tmp_path / "twice.json"
    path.write_text(json.dumps({"version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
                                "pre_tokenizer": {"type": "WhitespaceSplit"}, "post_processor": None, "decoder": None, "model": model}))
    texts = ["abc bc a", "", "aabc b"]
    tokenizer = Tokenizer.from_file(str(path))
    assert WordIds(str(path)).ids(texts) == [array("I", tokenizer.encode(t).ids).tobytes() for t in texts]
