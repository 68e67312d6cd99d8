"""Generate a small random fleet covering edge cases: nulls, duplicates, hot keys and boundary values.

All names, payloads and model replies are synthetic, and many are deliberately malformed.
"""

import json
from random import Random

from fleetgauge.functions.times import DAY, HOUR
from fleetgauge.queries.defaults import RECORDS_SINCE, SERVER_ROLLUPS_SINCE
from tests.builders import (
    NOW,
    make_host,
    make_item,
    to_datetime,
    make_api_trend,
    make_problem,
    make_reply,
    sample,
    make_bronze_trend,
    trigger,
)

HOSTS = range(1, 41)
HOT_ITEM = HOT_TRIGGER = 1

ITEM_KEYS = [
    *["system.cpu.util", "vm.memory.util"] * 3,
    *(
        f"vfs.fs.dependent.size[{suffix}"
        for suffix in ("/,pused]", "/,pused]", "C:,pused]", ",pused]", "/é,pused,x]")
    ),
    *(
        f"vfs.fs.dependent.size[{suffix}"
        for suffix in (
            "/]",
            "/,pused",
            '"/a,b",pused]',
            "/[0],pused]",
            "/, pused]",
            "]",
        )
    ),
    *(
        "system.cpu.util[,idle]",
        "SelfMon[x,pused]",
        "selfmon.ping",
        "a]b[PUSED",
        "k[" + "😀" * 1100 + "]",
        "",
        None,
    ),
]
PROBLEM_NAMES = [
    *(
        f"Service sync_{suffix} is down"
        for suffix in ("1a2b3", "FFEEDDCCBB", "00000", "1a2b", "123456789ab", "abcdeé")
    ),
    *(
        f"Updater {version} stopped"
        for version in ("1.2.3", "1.2.3.4", "1.2.3.4.5", "1.2", "３.１.４")
    ),
    *(f"Rack {number} is  hot" for number in range(5)),
    *(
        "",
        " ",
        'Says "no" \\ \n twice',
        "Température 🌡",
        "￮ before an emoji",
        "100% of %s",
    ),
]
NUMERIC_EDGE_CASES = [
    None,
    "",
    "n/a",
    "12,5",
    "NaN",
    "Infinity",
    " 7.5",
    "4.2d",
    "1e999",
    "+1",
    ".5",
    "5.",
    "８８",
    "7\n",
]
TRIAGE_JSON = json.dumps(
    {
        "headline": 'A {brace} and a "quote"',
        "probable_cause": "é\n" * 1500,
        "confidence": "mäßig",
    }
)
REPLIES = [
    *(
        TRIAGE_JSON,
        f"```json\n{TRIAGE_JSON}\n```",
        f"Here: {{no}} then [{TRIAGE_JSON}] done",
        f'A stray " hides {TRIAGE_JSON}',
    ),
    *(f"}} {TRIAGE_JSON}", f"}} {{ {TRIAGE_JSON}", TRIAGE_JSON[:-9]),
    *("{}", "", "{'headline': 'x'}", '{"headline": "x",}', '{"a": NaN}'),
    '{"headline": "first", "headline": "last", "confidence": null, "first_action": 7, "blast_radius": ""}',
    '{"headline": {"a": 1, "a": 2}, "Confidence": "high", "confidence": "high", "first_action": "~ok"}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    items = _generate_items(rng)
    problems = _generate_problems(rng)
    return {
        "api_hosts": _generate_hosts(rng),
        "api_items": items,
        "api_history": _generate_history(rng, items),
        "api_trends": _generate_api_trends(rng, items),
        "bronze_trends": _generate_bronze_trends(rng, items),
        "api_responses": _generate_responses(rng),
        "api_triggers": _generate_triggers(rng),
        "api_problems": problems,
        "poll_snapshots": _generate_snapshots(rng, problems),
        "seen_events": [
            {"eventid": row["eventid"]} for row in problems if rng.random() < 0.6
        ],
        "pushed_alerts": _generate_pushes(rng, problems),
        "model_replies": _generate_replies(rng, problems),
    }


def _maybe_edge_case(rng: Random, default, *edge_cases, chance: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _entries(rng: Random, default: list[dict]) -> list | None:
    return _maybe_edge_case(
        rng, default, None, [], [None, *default], [{}, *default], default * 2
    )


def _generate_hosts(rng: Random) -> list[dict]:
    addresses = [None, {"ip": None}, {"ip": ""}, {"ip": "10.0.0.1"}]
    return [
        {
            **make_host(hostid),
            "status": rng.choice("01"),
            "interfaces": _entries(rng, rng.choices(addresses, k=2)),
        }
        for hostid in HOSTS
    ]


def _generate_items(rng: Random) -> list[dict]:
    items = [
        make_item(HOT_ITEM),
        make_item(2, "vm.memory.util"),
        make_item(3, "vfs.fs.dependent.size[/hot,pused]"),
    ]
    for itemid, key in enumerate(ITEM_KEYS * 3, start=4):
        host = {
            **make_host(rng.choice([1, 1, 2, 3, 4])),
            **_maybe_edge_case(rng, {}, {"host": "twin"}, chance=0.3),
        }
        fields = {
            "name": _maybe_edge_case(rng, f"Item {itemid % 7}", None, "ü" * 1100),
            "units": rng.choice(["%", "", None]),
            "status": _maybe_edge_case(rng, "0", "1"),
            "value_type": _maybe_edge_case(rng, "0", "3", "4", chance=0.2),
            "hosts": _entries(rng, [host, make_host(5)][: rng.choice([1, 1, 2])]),
        }
        items.append(make_item(itemid, key, **fields))
    return items


def _generate_history(rng: Random, items: list[dict]) -> list[dict]:
    rows = []
    for itemid in [*(row["itemid"] for row in items), 999]:
        is_dense = itemid <= 3
        clock, ns, is_busy = NOW + 60, 0, True
        for _ in range(2_500 if is_dense else 60):
            step = rng.choice([0, 0, 1, 20, 59] if is_dense else [60, 300, 300, 300])
            step = _maybe_edge_case(
                rng, step, 301, 4 * HOUR, chance=0.001 if is_dense else 0.04
            )
            clock = clock - step
            ns = 0 if step else ns + 1_500
            is_busy = _maybe_edge_case(
                rng, is_busy, not is_busy, chance=0.005 if is_dense and is_busy else 0.1
            )
            value = rng.choice(
                [85, "8.5e1", 94.75, 95, 100] if is_busy else [-0.0, 12.5, 84.75]
            )
            rows.append(
                sample(
                    itemid,
                    clock,
                    _maybe_edge_case(rng, value, *NUMERIC_EDGE_CASES, chance=0.03),
                    ns,
                )
            )
    rows += rng.choices(rows, k=300) + rows[5:6] * 500
    rng.shuffle(rows)
    return rows


def _generate_bronze_trends(rng: Random, items: list[dict]) -> list[dict]:
    rows = []
    for itemid in [*(row["itemid"] for row in items), 999]:
        baseline = rng.choice([10, 55, 63, 85, 95])
        daily_growth = rng.choice([0, 0, 0.25, 1, -0.5])
        for day in range(rng.choice([0, 0, 20]), rng.choice([12, 29, 30, 31, 31, 31])):
            if day in (10, 11) or rng.random() < 0.1:
                continue
            for hour in (0, 5):
                clock = RECORDS_SINCE + day * DAY + hour * HOUR
                for _ in range(_maybe_edge_case(rng, 1, 2, 3, chance=0.2)):
                    value = _maybe_edge_case(
                        rng,
                        baseline + daily_growth * day,
                        None,
                        0.0,
                        120.0,
                        chance=0.04,
                    )
                    loaded_at = RECORDS_SINCE + (day + rng.choice([1, 1, 2])) * DAY
                    rows.append(
                        make_bronze_trend(
                            itemid,
                            clock,
                            value,
                            loaded_at,
                            num=rng.choice([None, 0, 1, 60]),
                        )
                    )
    rows += rows[:1] * 1_000
    rng.shuffle(rows)
    return rows


def _generate_api_trends(rng: Random, items: list[dict]) -> list[dict]:
    return [
        make_api_trend(
            row["itemid"],
            clock,
            "55",
            num=_maybe_edge_case(rng, "60", None, "-1", "1.0", "2147483648", "007"),
            value_max=_maybe_edge_case(
                rng, "55", "18446744073709551615", *NUMERIC_EDGE_CASES
            ),
            visible_at=clock + _maybe_edge_case(rng, HOUR, 0, HOUR + 1, 30 * HOUR),
        )
        for row in items
        for midnight in range(SERVER_ROLLUPS_SINCE, NOW, DAY)
        for clock in (
            midnight,
            midnight + 5 * HOUR,
            midnight + 6 * HOUR,
            midnight + 7 * HOUR,
        )
        if rng.random() < 0.9
    ]


def _generate_responses(rng: Random) -> list[dict]:
    valid = '{"itemid": "7", "clock": "3600", "num": "2", "value_min": "1", "value_avg": "1e1", "value_max": null}'
    elements = [
        *(
            valid,
            valid,
            json.dumps(valid),
            "null",
            "3",
            "[]",
            "{}",
            valid.replace('"2"', "2"),
            valid.replace('"7"', '"-7"'),
        ),
        *(
            f"{valid[:-1]}, {extra}}}"
            for extra in (
                '"num": "9"',
                '"num": [1]',
                '"x": {"error": 1}',
                '"clock": null',
            )
        ),
    ]
    templates = [
        *['{"jsonrpc": "2.0", "result": [%s], "id": 1}'] * 6,
        *(' {\n"result": 1, "result": [%s]}\n', '{"result": [%s], "error": null}'),
        *('{"result": [%s]} x', '{"result": [%s'),
        *(
            '[{"result": [%s]}]',
            '{"result": [%s]}]',
            '{"result": [%s]},"end"]',
            '{"Result": [%s]}',
            "<html>%s</html>",
        ),
    ]
    return [
        {
            "call_id": call_id,
            "api_method": _maybe_edge_case(
                rng, "trend.get", "host.get", "apiinfo.version"
            ),
            "http_status": _maybe_edge_case(rng, 200, None, 199, 299, 300),
            "body": _maybe_edge_case(
                rng,
                rng.choice(templates) % ", ".join(rng.choices(elements, k=5)),
                None,
                "",
            ),
        }
        for call_id in range(120)
    ]


def _generate_triggers(rng: Random) -> list[dict]:
    chained_pairs = [(hostid, hostid + 1) for hostid in range(28, 36)]
    wide_groups = [range(1, 12), range(9, 21), range(9, 21), range(15, 29)]
    host_groups = [
        *chained_pairs,
        *wide_groups,
        (1, 2),
        (2, 1),
        (1, 25),
        (37, 38, 99),
        (38, 99),
        (99, 39),
    ]
    triggers = [
        trigger(100 + index, *hostids, itemid=2)
        for index, hostids in enumerate(host_groups)
    ]
    for triggerid in range(2, 60):
        items = [
            {"itemid": rng.randint(1, 75), "key_": rng.choice(ITEM_KEYS)}
            for _ in range(2)
        ]
        hosts = _entries(rng, [make_host(rng.choice([1, 1, *range(2, 15)]))])
        triggers.append(
            {"triggerid": triggerid, "hosts": hosts, "items": _entries(rng, items)}
        )
    return [trigger(HOT_TRIGGER, itemid=HOT_ITEM), *triggers]


def _generate_problems(rng: Random) -> list[dict]:
    rows = []
    for eventid in range(9_700, 10_500):
        objectid = _maybe_edge_case(
            rng, rng.choice([*range(2, 62), 108, 109]), HOT_TRIGGER, chance=1 / 3
        )
        # Align timestamps to coarse intervals with one second of jitter, so gaps often equal a threshold exactly.
        age = (
            rng.randrange(-2, 60) * 600
            if rng.random() < 0.7
            else rng.randrange(35 * 4) * 6 * HOUR
        )
        clock = NOW - age + rng.choice([0, 0, 0, 1, -1])
        fields = {
            "clock": clock,
            "r_clock": _maybe_edge_case(
                rng,
                clock + rng.choice([-5, 0, 1, 900, 901, HOUR, 3 * DAY]),
                0,
                chance=0.25,
            ),
            "severity": _maybe_edge_case(
                rng,
                rng.choice("2345"),
                None,
                "0",
                "1",
                "10",
                " 3",
                "05",
                "",
                chance=0.2,
            ),
            "tags": _entries(
                rng, [{"tag": "site", "value": rng.choice(["north", "", None])}]
            ),
        }
        name = _maybe_edge_case(
            rng, rng.choice(PROBLEM_NAMES), f"Only on {objectid}", chance=0.3
        )
        rows.append(make_problem(eventid, name, objectid, **fields))
    return rows


def _generate_snapshots(rng: Random, problems: list[dict]) -> list[dict]:
    """Generate snapshots in which events appear, disappear, and change name or severity between polls."""
    rows = [{**make_problem(1, severity="1"), "poll_clock": NOW - 900}]
    for poll_clock in (NOW - 840, NOW - 720, NOW - 360, NOW - 240, NOW - 120):
        for row in problems[:120]:
            if rng.random() < 0.7:
                overrides = _maybe_edge_case(
                    rng,
                    {},
                    {"name": rng.choice(PROBLEM_NAMES)},
                    {"severity": rng.choice("015")},
                )
                rows += [
                    {**row, **overrides, "poll_clock": poll_clock}
                ] * _maybe_edge_case(rng, 1, 2)
    return rows


def _generate_pushes(rng: Random, problems: list[dict]) -> list[dict]:
    templates = [
        *[
            '{"eventid": "%d"}',
            '{"eventid": "%d", "host": null, "severity": "High", "extra": [1]}',
        ]
        * 4,
        *(
            '{"eventid": %d}',
            '{"eventid": "0%d"}',
            '{"eventid": " %d"}',
            '{"EventID": "%d"}',
            '{"eventid": "%d"} x',
        ),
        *(
            '{"eventid": "%d", "severity": 4}',
            '{"eventid": 1, "eventid": "%d"}',
            '[{"eventid": "%d"}]',
            "eventid=%d",
        ),
    ]
    return [
        {
            "request_id": request_id,
            "received_at": to_datetime(NOW - rng.randrange(4_000) / 4),
            "body": _maybe_edge_case(
                rng,
                rng.choice(templates) % rng.choice(problems[:200])["eventid"],
                None,
                "",
            ),
        }
        for request_id in range(300)
    ]


def _generate_replies(rng: Random, problems: list[dict]) -> list[dict]:
    rows = []
    for reply_id, problem in enumerate(rng.choices(problems, k=len(problems)), start=1):
        text = rng.choice(REPLIES)
        row = make_reply(
            problem["eventid"],
            text[:7],
            rng.choice(["end_turn", "max_tokens", None]),
            reply_id,
        )
        blocks = [
            *row["content"],
            None,
            {"type": "draft", "text": "{}"},
            {"type": "text", "text": text[7:]},
        ]
        model_name = rng.choice(["a", "A", "", None])
        rows.append(
            {
                **row,
                "model_name": model_name,
                "content": _maybe_edge_case(rng, blocks, None),
            }
        )
    return rows
