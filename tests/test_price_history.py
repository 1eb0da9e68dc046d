"""Price periods compared with a day-by-day replay of made-up price lists."""

import datetime as dt
import os
import random

from conftest import write
from dropzone.plans.price_history import write_price_history
from dropzone.sources.feeds import FeedSettings

LISTS = FeedSettings("prices", "prices_*.tsv", {"header": "true", "delimiter": "\t", "inferSchema": "true"})
ACTIVE = {"true": True, "TRUE": True, "Yes": True, "no": False, "false": False, "maybe": None, "": None}


def test_periods_equal_a_replay(spark, scratch):
    draw = random.Random(4)
    versions, landed = {}, {}
    for number in range(12):
        name = f"prices_{number} é+%41.tsv"
        landed[name] = draw.choice([None, dt.datetime(2026, 3, draw.randint(1, 3), tzinfo=dt.timezone.utc)])
        lines = []
        for line in range(40):
            sku, day = draw.choice(["a", "A", "b ", "c", ""]), draw.choice(["2026-02-30", "2026-3-1", "", *[f"2026-03-{d:02}" for d in range(1, 15)]])
            price, currency, active = draw.choice(["1.5", "2", ""]), draw.choice(["EUR", " eur", "  ", ""]), draw.choice(list(ACTIVE))
            lines.append(f"{sku}\t{price}\t{currency}\t{day}\t{active}")
            if sku and day > "2026-03" and len(day) == 10:
                at = landed[name].timestamp() if landed[name] else 0
                terms = (float(price) if price else None, currency.strip().upper() or None, ACTIVE[active])
                key = sku, dt.date.fromisoformat(day)
                versions[key] = max(versions.get(key, ((-1,), None)), ((at, name, line), terms), key=lambda version: version[0])
        write(os.path.join(scratch, "in", name), "sku\tprice\tcurrency\tvalid_from\tactive\n" + "\n".join(lines) + "\n")
    wanted = []
    for (sku, day), (_, terms) in sorted(versions.items()):
        if wanted and wanted[-1][0] == sku:
            if wanted[-1][3:] == terms:
                continue
            wanted[-1] = (*wanted[-1][:2], day - dt.timedelta(1), *wanted[-1][3:])
        wanted.append((sku, day, None, *terms))
    arrivals = spark.createDataFrame(list(landed.items()), "name string, landed_at timestamp")
    found = write_price_history(spark, LISTS, scratch + "/in/prices_*.tsv", arrivals, scratch + "/out")
    assert found.columns == ["sku", "valid_from", "valid_to", "price", "currency", "active"]
    assert sorted(map(tuple, found.collect()), key=lambda row: row[:2]) == wanted
    assert write_price_history(spark, LISTS, scratch + "/none/prices_*.tsv", arrivals, scratch + "/empty").count() == 0
