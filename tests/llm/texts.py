"""Invented texts for the tests of corpus operators, odd rows among them."""

import random

SYLLABLES = "ba de fi go lu ma ne pi ro su ta vé zo ich the".split()


def word(rng: random.Random) -> str:
    return "".join(rng.choice(SYLLABLES) for _ in range(rng.choice((1, 2, 2, 3))))


def prose(rng: random.Random, words: int) -> str:
    return "".join(word(rng) + rng.choice((" ", " ", " ", ", ", ".\n")) for _ in range(words)).strip()


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = word(rng).upper()
    return " ".join(words)


#: Nothing, blanks, one and two words, odd white space, characters of up to four bytes, one long word.
ODD = [None, "", " \n\t ", "One", "one", "two words", "TWO  words", "a\x0bb\x0cc d", " x　y z", "🦉 Ünï 漢字 🦉 ünï", "x" * 5000, "\n\nline\n"]


def corpus(seed: int, documents: int, words: int = 60) -> list[str | None]:
    """Prose with exact copies and with copies that differ by more and more words."""
    rng = random.Random(seed)
    texts = []
    for _ in range(documents):
        base = prose(rng, rng.randrange(words // 2, words * 2))
        texts.append(base)
        if rng.random() < 0.3:
            texts += [base] * rng.randrange(1, 4)
        if rng.random() < 0.4:
            for _ in range(rng.randrange(1, 6)):
                base = edited(rng, base, rng.randrange(1, 3))
                texts.append(base)
    texts += ODD
    rng.shuffle(texts)
    return texts
