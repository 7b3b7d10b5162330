"""Whole texts in runs of bounded size, for work that handles many texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

RUN_CHARACTERS = 4_000_000


def text_runs(texts: Iterable[str | None], size: int = RUN_CHARACTERS) -> Iterator[tuple[int, list[str]]]:
    """``(place of the first, texts)`` for runs that end once they hold ``size`` characters; null texts become empty."""
    first, run, held = 0, [], 0
    for place, text in enumerate(texts):
        run.append(text or "")
        held += len(run[-1])
        if held >= size:
            yield first, run
            first, run, held = place + 1, [], 0
    if run:
        yield first, run
