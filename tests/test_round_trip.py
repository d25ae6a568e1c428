"""Round trip: player records rendered into pages by the test, stored as a
crawl, and extracted back into the same records.

All players, clubs, agencies and pages here are made up for the test.
"""

import datetime as dt

from plantel.plans import season_load as sl
from plantel.sources.tables import CLUB_DIRECTORY, CRAWLED_PAGES, RECORD

BASE = "https://squads.test"
HEAD = '<html><body><div class="data-header"><h1>x</h1></div><main>'
TAIL = "</main></body></html>"
CHALLENGE = '<html><body><div class="challenge">espera</div></body></html>'

CLUBS = [(1, "Valencia Prueba CF"), (2, "Club Dos")]
PLAYERS = [
    dict(club=1, n=1, name="Ana Uno", position="Delantero centro", age=24, value="12,50 mill. €",
         value_eur=12500000, height="1,85 m", foot="derecho", contract="30/06/2027", agency="Agencia A",
         secondary=["Extremo derecho", "Mediapunta"], totals=["", "Total:", "30", "12", "6", "4", "-", "1", "2.400'"],
         injuries=[("25/26", "Esguince", "14 días"), ("24/25", "Gripe", "3 días")],
         transfers=[("Club Dos", "Valencia Prueba CF", "Traspaso")]),
    dict(club=1, n=2, name="Bea Dos", position="Portero", age=31, value="800 mil €", value_eur=800000,
         height="1,90 m", foot="izquierdo", contract="-", agency="Agencia B", secondary=None,
         totals=["", "Total:", "10", "-", "4", "-", "-", "12", "4", "930'"], injuries=[],
         transfers=[("Valencia Prueba Juvenil A", "Valencia Prueba CF", "Libre")]),
    dict(club=1, n=3, name="Cai Tres", position="Pivote", age=22, value="-", value_eur=0,
         height=None, foot=None, contract=None, agency=None, secondary=None, totals=None, injuries=None,
         transfers=[], challenge=True),
    dict(club=2, n=4, name="Ana Uno", position="Lateral derecho", age=29, value="1 mill. €", value_eur=1000000,
         height="1,70 m", foot="derecho", contract="30/06/2026", agency="Agencia C", secondary=None,
         totals=["", "Total:", "5", "0", "0", "1", "0", "0", "300'"], injuries=[], transfers=[]),
    dict(club=2, n=5, name="Dan Cinco", position="Mediocentro", age=27, value="2,48 mill. €", value_eur=2480000,
         height="1,78 m", foot="ambidiestro", contract="31/02/2028", agency="Agencia D", secondary=["Pivote"],
         totals=["", "Total:", "20", "3", "2", "5", "1", "0", "1.500'"],
         injuries=[("25/26", "Rotura fibrilar", "40 días")],
         transfers=[("Club Tres", "Club Dos", "Cesión"), ("Club Dos", "Valencia Prueba B", "Fin de cesión")]),
]


def _href(p):
    return f"/p{p['n']}/profil/spieler/{p['n']}"


def _roster(club):
    rows = []
    for p in PLAYERS:
        if p["club"] != club:
            continue
        rows.append(f'<tr class="odd"><td>{p["n"]}</td><td class="posrela"><table class="inline-table">'
                    f'<tr><td rowspan="2"></td><td class="hauptlink"><a href="{_href(p)}">{p["name"]}</a></td></tr>'
                    f'<tr><td>{p["position"]}</td></tr></table></td><td class="zentriert">01/01/2000 ({p["age"]})'
                    f'</td><td class="rechts hauptlink">{p["value"]}</td></tr>')
    return HEAD + '<table class="items"><tbody>' + "".join(rows) + "</tbody></table>" + TAIL


def _profile(p):
    if p.get("challenge"):
        return CHALLENGE
    spans = "".join(f'<span class="info-table__content--regular">{label}</span>'
                    f'<span class="info-table__content--bold">{value}</span>'
                    for label, value in [("Altura:", p["height"]), ("Pie:", p["foot"]),
                                         ("Contrato hasta:", p["contract"]), ("Agente:", p["agency"])])
    dl = ("<dl><dt>Otras posiciones:</dt><dd>" + "<br>".join(p["secondary"]) + "</dd></dl>") if p["secondary"] else ""
    return HEAD + spans + dl + TAIL


def _performance(p):
    if p.get("challenge"):
        return CHALLENGE
    cells = "".join(f"<td>{c}</td>" for c in p["totals"])
    return HEAD + f'<table class="items"><tbody><tr><td>Liga</td></tr></tbody><tfoot><tr>{cells}</tr></tfoot></table>' + TAIL


def _injuries(p):
    if p.get("challenge"):
        return CHALLENGE
    if not p["injuries"]:
        body = '<tr><td colspan="6">Sin lesiones conocidas</td></tr>'
    else:
        body = "".join(f'<tr><td>{s}</td><td class="hauptlink">{d}</td><td>a</td><td>b</td><td>{days}</td><td>1</td></tr>'
                       for s, d, days in p["injuries"])
    return HEAD + f'<table class="items"><tbody>{body}</tbody></table>' + TAIL


def _transfers(p):
    secs = "".join(f'<section><div>2020</div><a href="/o/verein/1">{o}</a><a href="/d/verein/2">{d}</a> {t}</section>'
                   for o, d, t in p["transfers"])
    return HEAD + f"<tm-player-transfer-history>{secs}</tm-player-transfer-history>" + TAIL


def _expected(p, club_name):
    ok = not p.get("challenge")
    t = [c.replace("'", "").replace(".", "") for c in (p["totals"] or [])]
    num = (lambda i: int(t[i]) if ok and t[i] not in ("", "-") else 0)
    keeper = ok and len(t) >= 10
    first_injury = p["injuries"][0] if ok and p["injuries"] else None
    arrival = next((o for o, d, kind in p["transfers"] if "valencia" in d.lower() and "fin de cesión" not in kind.lower()), None)
    academy = arrival is not None and "valencia" in arrival.lower()
    contract = {"30/06/2027": dt.date(2027, 6, 30), "30/06/2026": dt.date(2026, 6, 30)}.get(p["contract"])
    return dict(
        club=club_name, name=p["name"], position=p["position"], age=p["age"], market_value_eur=p["value_eur"],
        link=f"{BASE}{_href(p)}/plus/0?saison=2025",
        goals=num(3) if ok else 0, assists=(0 if keeper else num(4)) if ok else 0, minutes=num(-1) if ok else 0,
        matches=num(2) if ok else 0, yellows=(num(4) if keeper else num(5)) if ok else 0,
        second_yellows=(num(5) if keeper else num(6)) if ok else 0, reds=(num(6) if keeper else num(7)) if ok else 0,
        goals_conceded=num(7) if keeper else 0, clean_sheets=num(8) if keeper else 0,
        last_injury=first_injury[1] if first_injury else "Ninguna registrada",
        injuries=sum(1 for s, _, _ in p["injuries"] if "25/26" in s) if ok else 0,
        last_injury_days=int(first_injury[2].split()[0]) if first_injury else 0,
        height_cm=int(p["height"][0]) * 100 + int(p["height"][2:4]) if ok else 0,
        foot=p["foot"] if ok else "Desconocido", contract_end=contract if ok else None,
        is_academy=academy if ok else False,
        previous_club=("Canterano" if academy else arrival) if ok and arrival else "Desconocido",
        secondary_positions=", ".join(p["secondary"]) if ok and p["secondary"] else "Ninguna",
        agency=p["agency"] if ok else "Sin agente", salary_eur=0)


def test_records_round_trip(spark, tmp_path):
    t0 = dt.datetime(2025, 9, 1)
    rows, pid = [], 0

    def add(url, kind, club, html):
        nonlocal pid
        pid += 1
        rows.append((pid, url, kind, club, t0 + dt.timedelta(minutes=pid), 200, html))

    for ord_, _ in CLUBS:
        add(f"{BASE}/club-{ord_}/kader/verein/{ord_}/saison_id/2025", "roster", ord_, _roster(ord_))
    for p in PLAYERS:
        profile = f"{BASE}{_href(p)}/plus/0?saison=2025"
        add(profile, "profile", p["club"], _profile(p))
        add(profile.replace("/profil/", "/leistungsdaten/"), "performance", p["club"], _performance(p))
        add(profile.replace("/profil/", "/verletzungen/"), "injuries", p["club"], _injuries(p))
        add(f"{BASE}/p{p['n']}/transfers/spieler/{p['n']}", "transfers", p["club"], _transfers(p))
    data = tmp_path / "tables"
    spark.createDataFrame(rows, CRAWLED_PAGES).write.parquet(str(data / "crawled_pages.parquet"))
    spark.createDataFrame([(o, c, f"{BASE}/club-{o}", None) for o, c in CLUBS], CLUB_DIRECTORY) \
        .write.parquet(str(data / "club_directory.parquet"))

    got = {r.name: r.asDict() for r in sl.extract_squad_records(spark, str(data)).collect()}
    names = dict(CLUBS)
    # The namesake at the second club collapses into the first club's row.
    expected = {p["name"]: _expected(p, names[p["club"]]) for p in reversed(PLAYERS)}
    assert set(got) == set(expected)
    for name, want in expected.items():
        assert list(got[name]) == RECORD.fieldNames()
        for col, value in want.items():
            assert got[name][col] == value, (name, col, got[name][col], value)
