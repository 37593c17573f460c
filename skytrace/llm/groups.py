"""Reading sorted rows group by group inside a task."""

from collections.abc import Iterator

import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup batches of rows sorted by ``keys`` so that no group is torn apart. At most one
    batch and one group are held."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        if held and not (held[-1][keys].iloc[-1] == batch[keys].iloc[0]).all():
            yield pd.concat(held, ignore_index=True)
            held = []
        if last.all():
            held.append(batch)
        else:
            yield pd.concat([*held, batch[~last]], ignore_index=True)
            held = [batch[last]]
    if held:
        yield pd.concat(held, ignore_index=True)


def run_numbers(rows: pd.DataFrame, keys: list[str]):
    """0, 1, 2 ... for each run of equal ``keys`` in sorted rows."""
    changed = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()
    return changed.cumsum() - 1
