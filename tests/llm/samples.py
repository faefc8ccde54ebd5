"""Small invented texts: two made-up languages, sound and junk prose."""

import random

SOUNDS = {"xa": ["ka", "lo", "mi", "tu", "ra"], "xb": ["schr", "eng", "önk", "zub", "ähl"]}


def prose(draw: random.Random, lang: str = "xa", words: int = 60) -> str:
    return " ".join("".join(draw.choices(SOUNDS[lang], k=draw.randint(1, 4))) for _ in range(words)) + "."


def junk(draw: random.Random, lang: str = "xa", words: int = 60) -> str:
    kind = draw.randrange(3)
    if kind == 0:
        return " ".join(w + draw.choice(["***", "&&&", "###"]) for w in prose(draw, lang, words).split())
    if kind == 1:
        return prose(draw, lang, words).upper().replace(" ", "!! ")
    return " ".join([prose(draw, lang, 1)] * words)
