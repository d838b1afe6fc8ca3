import random

import pytest

BASE = "alpha beta gamma delta eps zeta eta theta iota kappa la mu nu xi omi pi rho sigma tau ups".split()


def prose(seed: int, n: int) -> list[str]:
    """Made-up words for the tests, the same for one seed."""
    rng = random.Random(seed)
    return [rng.choice(BASE) + rng.choice(BASE) + str(rng.randrange(30)) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Small documents made up for the tests, with odd ones: null, empty, blank, short, repetitive, copied and edited."""
    a, b = prose(1, 120), prose(2, 90)
    edited = a[:60] + ["changed"] + a[61:]
    return [
        (1, " ".join(a)), (2, " ".join(a)), (3, " ".join(edited)), (4, " ".join(b)), (5, None), (6, ""), (7, " \t\n"),
        (8, "one"), (9, "ONE"), (10, "two words"), (11, "again " * 150), (12, " ".join(b[:50] + a[20:80])), (13, "Größe δορα 漢字 🙂  x\r\n" * 9),
        (14, " ".join(prose(3, 70)) + "\n" + " ".join(b[10:60])), (None, " ".join(a[:80])), (15, "x" * 5000), (16, "x" * 130),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents as a table whose other columns clash with names that the operators use for results and keys."""
    rows = [(i, t, "n", 1, 2.0, "k") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_tokens int, score double, key string")
