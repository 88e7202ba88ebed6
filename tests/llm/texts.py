"""Invented documents for the tests: plain prose and odd cases."""

import random

WORDS = "river stone walks under bright morning clouds while seven small boats carry salt and wheat past quiet towns".split()


def prose(seed: int, n_words: int, line_words: int = 12) -> str:
    """Random sentences, a line each, the same for the same seed."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + line_words]) + "." for i in range(0, n_words, line_words))


# Null, empty, white space only, one word, ties, copies that differ in white space, accents,
# a four-byte character, and a text much longer than the others.
ODD = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "word"),
    (5, "word"),
    (6, "wo rd"),
    (7, "Élan vital \U0001f30d über alles"),
    (8, prose(8, 60)),
    (9, prose(8, 60) + "\n"),
    (10, prose(8, 60).replace("\n", "\n\n")),
    (11, prose(11, 20_000)),
    (12, "a" * 700),
]
