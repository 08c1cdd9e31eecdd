"""Write small raw drop folders by hand, as a feed delivers them (made-up rows for tests)."""

from __future__ import annotations

import json
import os


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def result_line(res, race, drv, pos, pts, **extra) -> str:
    row = {"resultId": res, "raceId": race, "driverId": drv, "constructorId": 1, "number": 5,
           "grid": 3, "position": pos, "positionText": str(pos), "positionOrder": pos or 20,
           "points": pts, "laps": 50, "statusId": 1}
    row.update(extra)
    return json.dumps(row)


def write_results(root: str, drop: str, lines: list[str]) -> None:
    write(os.path.join(root, drop, "results.json"), "\n".join(lines) + "\n")


def write_full_drop(root: str, drop: str) -> None:
    """One drop with every source, including the awkward cases each reader must handle."""
    base = os.path.join(root, drop)
    write(os.path.join(base, "circuits.csv"),
          "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
          "1,mon,Circuit One,Town,Land,43.7,7.4,7,http://x\n"
          "2,spa,Circuit Two,Ville,Pays,50.4,5.9,,http://y\n")
    write(os.path.join(base, "races.csv"),
          "raceId,year,round,circuitId,name,date,time,url\n"
          "10,2021,1,1,GP One,2021-03-28,15:00:00,http://r\n"
          "11,2021,2,2,GP Two,2021-04-18,\\N,http://s\n")
    write(os.path.join(base, "constructors.json"),
          json.dumps({"constructorId": 1, "constructorRef": "red", "name": "Red", "nationality": "X",
                      "url": "http://c"}) + "\n")
    write(os.path.join(base, "drivers.json"),
          json.dumps({"driverId": "7", "driverRef": "ada", "number": 7, "code": "ADA",
                      "name": {"forename": "Ada", "surname": "Rossi"}, "dob": "1990-01-02",
                      "nationality": "Italian", "url": "u"}) + "\n" +
          json.dumps({"driverId": "\\N", "driverRef": "bo", "number": None, "code": None,
                      "name": {"forename": "Bo", "surname": None}, "dob": None,
                      "nationality": "Swedish", "url": "u"}) + "\n")
    write(os.path.join(base, "results.json"),
          result_line(100, 10, 7, 1, 25.0) + "\n" +
          result_line(101, 11, 7, "3", 15.0) + "\n")   # a position given as text
    write(os.path.join(base, "pit_stops.json"), json.dumps([
        {"raceId": 10, "driverId": 7, "stop": 1, "lap": 20, "time": "15:30:00", "duration": "22.5",
         "milliseconds": 22500},
        {"raceId": 10, "driverId": 7, "stop": 2, "lap": 40, "time": "15:60:00", "duration": "1:02.5",
         "milliseconds": 62500}], indent=2))
    for i in range(2):
        write(os.path.join(base, "lap_times", f"part-{i}.csv"),
              "raceId,driverId,lap,position,time,milliseconds\n"
              f"10,7,{2 * i + 1},1,1:30.000,90000\n10,7,{2 * i + 2},1,\\N,\n")
        write(os.path.join(base, "qualifying", f"q-{i}.json"), json.dumps([
            {"qualifyId": 500 + i, "raceId": 10 + i, "driverId": 7, "constructorId": 1, "number": 7,
             "position": 1, "q1": "1:20.000", "q2": "", "q3": None}], indent=1))
