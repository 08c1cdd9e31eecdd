"""A small three-drop feed with hand-checked standings.

Made-up data for the tests: drivers Ada, Bo and Cy, teams Red and Blue.
Races 1 and 4 are in 2020, races 2 and 3 in 2021; race 4 names a circuit
that does not exist.  Every drop carries the same dimension snapshots.
"""

from __future__ import annotations

import os

from pitwall.schemas import SOURCES

DROPS = ("2021-03-21", "2021-03-28", "2021-04-18")

DRIVERS = {1: ("Ada", "Rossi", "Italian"), 2: ("Bo", "Lind", "Swedish"), 3: ("Cy", "Marsh", "British")}
TEAMS = {1: "Red", 2: "Blue"}
RACES = {1: (2020, 1, 1, "2020-07-05"), 4: (2020, 2, 99, "2020-07-12"),
         2: (2021, 1, 2, "2021-03-28"), 3: (2021, 2, 3, "2021-04-18")}

# drop, resultId, raceId, driverId, constructorId, position, points
RESULTS = [
    ("2021-03-21", 1, 1, 1, 1, 1, 25.0),
    ("2021-03-21", 2, 1, 2, 2, 2, 18.0),
    ("2021-03-21", 3, 1, 2, 2, 12, 0.0),     # second result of Bo in race 1: dropped
    ("2021-03-21", 4, 1, 3, 2, None, 0.0),   # did not finish
    ("2021-03-21", 5, 4, 3, 2, 1, 25.0),     # unknown circuit
    ("2021-03-28", 6, 2, 1, 1, 1, 25.0),
    ("2021-03-28", 7, 2, 2, 2, 2, 18.0),
    ("2021-03-28", 8, 2, 3, 2, 10, 1.0),
    ("2021-04-18", 7, 2, 2, 2, 3, 15.0),     # correction
    ("2021-04-18", 8, 2, 3, 2, 11, 0.0),     # corrected out of the top ten
    ("2021-04-18", 9, 3, 2, 2, 2, 18.0),
    ("2021-04-18", 10, 3, 1, 1, 6, 8.0),
    ("2021-04-18", 11, 3, 3, 1, 3, 7.5),     # team switch, half point
]

EXPECTED_DRIVER_STANDINGS = {
    (2021, "Ada Rossi", "Red", 33.0, 1, 1), (2021, "Bo Lind", "Blue", 33.0, 0, 1),
    (2021, "Cy Marsh", "Red", 7.5, 0, 3), (2021, "Cy Marsh", "Blue", 0.0, 0, 4),
    (2020, "Ada Rossi", "Red", 25.0, 1, 1), (2020, "Bo Lind", "Blue", 18.0, 0, 2),
    (2020, "Cy Marsh", "Blue", 0.0, 0, 3),
}

EXPECTED_CONSTRUCTOR_STANDINGS = {
    (2021, "Red", 40.5, 1, 1), (2021, "Blue", 33.0, 0, 2),
    (2020, "Red", 25.0, 1, 1), (2020, "Blue", 18.0, 0, 2),
}

# race_id, driver, position, points, calculated_points, updated
EXPECTED_CALCULATED = {
    (1, "Ada Rossi", 1, 25, 10, False), (1, "Bo Lind", 2, 18, 9, False),
    (4, "Cy Marsh", 1, 25, 10, False), (2, "Ada Rossi", 1, 25, 10, False),
    (2, "Bo Lind", 3, 15, 8, True), (2, "Cy Marsh", 10, 1, 1, False),
    (3, "Bo Lind", 2, 18, 9, False), (3, "Ada Rossi", 6, 8, 5, False),
    (3, "Cy Marsh", 3, 7, 8, False),
}


def write_feed(spark, folder: str) -> str:
    """Write the feed as one Parquet table per source (rows tagged with file_date)."""
    rows = {name: [] for name in SOURCES}
    for d in DROPS:
        for cid in (1, 2, 3):
            rows["circuits"].append((cid, f"c{cid}", f"Circuit {cid}", f"Town {cid}", "Land",
                                     1.0, 2.0, 10, "u", d))
        for rid, (year, rnd, cid, date) in RACES.items():
            rows["races"].append((rid, year, rnd, cid, f"GP {rid}", date, "14:00:00", "u", d))
        for tid, name in TEAMS.items():
            rows["constructors"].append((tid, name.lower(), name, "X", "u", d))
        for did, (first, last, nat) in DRIVERS.items():
            rows["drivers"].append((str(did), first.lower(), did, None, (first, last), None, nat, "u", d))
    for d, res, race, drv, team, pos, pts in RESULTS:
        rows["results"].append((res, race, drv, team, None, 1, pos, str(pos), pos or 20, pts, 50,
                                None, None, None, None, None, None, 1, d))
    for name, spec in SOURCES.items():
        ddl = spec.raw_ddl + "".join(f", {x}" for x in spec.extra_raw) + ", file_date STRING"
        spark.createDataFrame(rows[name], ddl).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
