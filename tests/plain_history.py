"""The stored layers computed run by run with plain loops, to compare jobs with."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict, namedtuple

Row = namedtuple("Row", "run stamp id ms kph km entry place")
NUMBER = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*")


def moment(ms):
    return None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def day(row):
    return None if row.ms is None else moment(row.ms).date()


def clean(row):
    """The row with its values converted, or None if one of them doesn't convert."""
    try:
        number = None if row.id is None else int(row.id)
    except ValueError:
        return None
    if number is not None and not -(2**31) <= number < 2**31:
        return None
    if any(v is not None and not NUMBER.fullmatch(v) for v in (row.kph, row.km)):
        return None
    return row._replace(id=number, **{k: None if (v := getattr(row, k)) is None else float(v) for k in ("kph", "km")})


class PlainHistory:
    """Bronze, silver and gold after all succeeded runs; ``objects`` has the first run that knew each id."""

    def __init__(self, landed):
        feed, responses, lookups, runs = (t.collect() for t in (landed.feed, landed.responses, landed.lookups, landed.runs))
        self.runs = sorted((r for r in runs if r.status == "succeeded"), key=lambda r: r.run_id)
        page_run = {p.response_id: p.run_id for p in responses if p.http_status == 200}
        by_run = defaultdict(list)
        for e in sorted(feed, key=lambda e: e.entry_id):
            by_run[page_run.get(e.response_id)].append(e)
        self.listed, self.bronze, self.silver, self.gold, self.objects, self.fate = [], [], [], [], {}, {}
        self.count = Counter()
        for run in self.runs:
            for doc in (d for d in lookups if d.run_id == run.run_id and d.http_status == 200):
                try:
                    body = json.loads(doc.body)
                except ValueError:
                    continue
                if isinstance(body, dict) and body.get("neo_reference_id") is not None and body.get("close_approach_data") is not None:
                    self.objects.setdefault(int(body["neo_reference_id"]), run.run_id)
            rows = [
                Row(run.run_id, run.run_date, e.neo_reference_id, a.epoch_date_close_approach,
                    a.relative_velocity and a.relative_velocity.kilometers_per_hour, a.miss_distance and a.miss_distance.kilometers, e.entry_id, i)
                for e in by_run[run.run_id]
                if run.window_start <= dt.date.fromisoformat(e.feed_date) <= run.window_end
                for i, a in enumerate(e.close_approach_data or [])
            ]
            self.listed += rows
            new = self.fresh(self.bronze, rows, lambda r: (r.ms, r.id))
            self.bronze += new
            batch = self.fresh(self.silver, [c for r in new if (c := clean(r))], lambda r: (r.ms, r.id))
            self.silver += batch
            self.count.update((run.run_date, day(r)) for r in batch if r.id is not None)
            known = [r for r in batch if r.id in self.objects]
            kept = self.fresh(self.gold, known, lambda r: (day(r), r.id))
            self.gold += kept
            self.fate[run.run_date] = (run.run_id, len(batch), len(kept), len(batch) - len(known), len(known) - len(kept))

    @staticmethod
    def fresh(stored, rows, key):
        held = {key(r) for r in stored}
        return [r for r in rows if None in key(r) or key(r) not in held]
