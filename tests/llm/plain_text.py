"""Made-up texts and word-by-word helpers for checks by brute force."""

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return WORDS.findall((text or "").translate(LOWER))


def odd_texts():
    """Near copies, repeats, ties, null, empty, very short and very long texts."""
    rng = random.Random(11)
    vocabulary = ["w%d" % i for i in range(60)] + ["É", "ñu", "A.", "中文", "it's"]
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(6, 70))] for _ in range(25)]
    texts = [None, "", " \n", "one", "one", "two words", "Two  words\n", " ".join(vocabulary * 200)]
    for b in base:
        texts.append(" ".join(b))
        for _ in range(rng.randint(0, 4)):
            near = list(b)
            for _ in range(rng.randint(0, 3)):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append(" ".join(near))
    return texts
