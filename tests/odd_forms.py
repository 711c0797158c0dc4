"""Synthetic form tables containing edge-case and deliberately malformed documents."""

import json
from itertools import product

from fleetfolio.plans.forms import SEARCH_ATTACHMENT, SEARCH_URL
from tests.form_model import SYNC_CODE_ATTRIBUTE, dump_json, tag
from tests.support import START

TEXT = f"see {SEARCH_ATTACHMENT} at {SEARCH_URL}"
FIELDS = [
    {"field_value": value}
    for value in (TEXT, [TEXT], {"S": TEXT}, 20473, None, TEXT.upper(), "\x1f🔧")
]
INVALID_FIELDS = [
    None,
    5,
    TEXT,
    json.dumps(FIELDS[0]),
    [FIELDS[0]],
    {},
    {"label": TEXT},
]
TEMPLATES = [
    *([field] for field in FIELDS),
    *([{"sections": [field]}] for field in FIELDS),
    INVALID_FIELDS,
    [*INVALID_FIELDS, *FIELDS, {"sections": [*INVALID_FIELDS, *FIELDS, *FIELDS]}],
    [
        {"sections": FIELDS[0]},
        {"sections": json.dumps(FIELDS)},
        {"sections": [{"sections": FIELDS}]},
    ],
    *(
        None,
        [],
        {},
        "",
        0,
        False,
        1.5,
        FIELDS[0],
        json.dumps(FIELDS),
        {"0": 1, "1": 2},
        {"1": 2, "0": 1},
    ),
    {str(position): position for position in range(12)},
]
FORMS = [
    {
        "id": form_id,
        SYNC_CODE_ATTRIBUTE: str(form_id),
        "type": "note",
        "parent_form_id": 48260,
        "decode_template": template,
    }
    for form_id, template in enumerate(TEMPLATES, 1)
]
FORM_WITH_LINK = FORMS[len(FIELDS)]
FORM_VARIANTS = [
    *(
        FORM_WITH_LINK | {"id": 90, "parent_form_id": parent_id}
        for parent_id in ("48260", 48260.0, "048260", [48260])
    ),
    *(
        FORM_WITH_LINK | {"id": form_id}
        for form_id in (1, "0091", -1, "92x", None, True, 2**63)
    ),
]
IDENTIFIERS = [
    *(
        '"a"',
        '"A "',
        '" "',
        '"00"',
        '"0.0"',
        "12.0",
        "1e3",
        "1.5e-7",
        "-4",
        "true",
        str(2**70),
    ),
    *("null", '""', '"0"', "0", "-0.0", "0e5", "false", "[]", "[1]", "{}"),
]
# Numbers that don't round-trip through a double. Each appears in a payload, a listed form, its template and a search page.
EDGE_CASE_NUMBERS = [
    "2e23",
    "1e400",
    "12345678901234567.89",
    "-0.0",
    "0.1000000000000000000000000000000000000000010",
]
EDGE_CASE_FORM = (
    json.dumps(
        FORM_WITH_LINK
        | {
            "id": 89,
            SYNC_CODE_ATTRIBUTE: "rare",
            "n": "?",
            "decode_template": [*TEMPLATES[len(FIELDS)], "?"],
        }
    )
).replace('"?"', f'[{",".join(EDGE_CASE_NUMBERS)},"1|","|2"]')
PAYLOADS = [
    *(f'{{"n":{number}}}' for number in EDGE_CASE_NUMBERS),
    *('{"n":"1","n":2e23}', '{"\\uffff":"last in UTF-16"}'),
    *(
        '{"a":"1"}',
        '{"a":12.0}',
        '{"a.b":1e3}',
        '{"A":"x","é":"\\u001f"}',
        '{"a":1,"a":"2"}',
        "{}",
        '{"a":null}',
    ),
    *(
        '{"a":true}',
        '{"a":[{},[]]}',
        '{"id":"1"}',
        f'{{"{SYNC_CODE_ATTRIBUTE}":null}}',
        '{"a":"1"} x',
        '"{}"',
        None,
        '{"":""}',
    ),
]
KEYS = ["1", "001", "2", " 3", "4.9", "404", "", None]
ERRORS_BY_RESPONSE = {
    None: "call_failed",
    "": "not_json",
    "<html>": "not_json",
    '{"data":[{}],"myforms":[{}]} x': "not_json",
    '{"data":{},"myforms":{"0":{}}}': "unexpected_shape",
    '{"data":"[{}]","myforms":"[{}]"}': "unexpected_shape",
}


def build_item_json(**attributes):
    return dump_json(tag(attributes)["M"])


def build_response_rows(*bodies):
    return [(index, START, body) for index, body in enumerate(bodies)]


def _build_listing_rows():
    form_jsons = [
        f'{{"id":{identifier},"{SYNC_CODE_ATTRIBUTE}":"id {index}"}}'
        for index, identifier in enumerate(IDENTIFIERS)
    ]
    form_jsons += [
        f'{{"id":1,"{SYNC_CODE_ATTRIBUTE}":{identifier},"template":"own","gone":null}}'
        for identifier in IDENTIFIERS
    ]
    form_jsons.append(EDGE_CASE_FORM)
    mixed_body = json.dumps(
        {"myforms": [*INVALID_FIELDS, json.dumps(FORMS[0]), *FORMS]}
    )
    return build_response_rows(
        *ERRORS_BY_RESPONSE,
        mixed_body,
        f'{{"myforms":[{",".join(form_jsons)}]}}',
        '{"myforms":[]}',
    )


def _build_page_rows():
    escaped_body = json.dumps([*INVALID_FIELDS, *FORMS]).replace("/", "\\/")
    return build_response_rows(
        *ERRORS_BY_RESPONSE,
        escaped_body,
        json.dumps({"data": FORM_VARIANTS}),
        " []",
        f"[{EDGE_CASE_FORM}]",
    )


def _build_detail_rows():
    details = [(str(form["id"]), json.dumps({"myform": form})) for form in FORMS]
    details += [
        ("2", None),
        ("3", json.dumps({"myform": json.dumps(FORMS[0])})),
        ("1000", details[0][1]),
    ]
    details.append(("89", f'{{"myform":{EDGE_CASE_FORM}}}'))
    return [(index, START, *detail) for index, detail in enumerate(details)]


def _build_request_rows():
    stores = ["id", "code"]
    ops = ["update", "get", "delete", "PUT", "put", "update"]
    request_log = [
        (store, op, key, payload)
        for payload, op, key, store in product(PAYLOADS, ops, KEYS, stores)
    ]
    for first_key, op in ((90, "update"), (190, "put")):
        request_log += [
            (store, op, str(key), payload)
            for store in stores
            for key, payload in enumerate(PAYLOADS, first_key)
        ]
    return [(seq, START, *request) for seq, request in enumerate(request_log)]


def _build_export_line_rows():
    keys = [
        '{"N":"7"}',
        '{"N":"007"}',
        '{"N":"-0"}',
        '{"N":"7.0"}',
        f'{{"N":"{2**63}"}}',
        '{"N":7}',
        "7",
        "null",
    ]
    keys += [
        '{"S":"7"}',
        '{"S":""}',
        '{"S":" "}',
        '{"N":"8","S":"8"}',
        '{"\\u004e":"9"}',
    ]
    values = [
        '{"N":"2e23"}',
        '{"S":"\\u001f\\/"}',
        '{"M":{"\\uffff":{"S":""},"🔧":{"L":[]}}}',
        '{"S":5}',
        '{"N":"x"}',
    ]
    values += [
        "{}",
        '{"NULL":false}',
        '{"L":[1]}',
        '{"S":"","N":"1"}',
        '{"M":{"S":"x"}}',
        '{"M":{"S":{"S":"x"}}}',
    ]
    lines = [
        *ERRORS_BY_RESPONSE,
        "[]",
        "{}",
        *(f'{{"id": {key}, "{SYNC_CODE_ATTRIBUTE}": {key}}}' for key in keys),
    ]
    lines += [
        f'{{"z":{value},"id":{{"N":"1{n}"}},"{SYNC_CODE_ATTRIBUTE}":{{"S":"c{n}"}}}}'
        for n, value in enumerate(values)
    ]
    return [
        (index, *line)
        for index, line in enumerate(product(["id", "code", "other"], lines))
    ]


def tables():
    items = {
        key: build_item_json(decode_template=template, template=template)
        for key, template in enumerate(TEMPLATES, 1)
    }
    items |= {
        -9: items[1].replace("F_", "\\u0046_"),
        0: "{}",
        90: items[1][:-1],
        93: items[1] + "}",
    }
    items |= {
        94: build_item_json(a="\x1f"),
        96: build_item_json(**{"🔧": 1}),
        97: items[1][:-1],
        100: items[1] + "}",
    }
    return {
        "form_listings": _build_listing_rows(),
        "form_search_pages": _build_page_rows(),
        "form_details": _build_detail_rows(),
        "form_export_lines": _build_export_line_rows(),
        "form_requests": _build_request_rows(),
        "forms_by_id": list(items.items()),
        "forms_by_code": [(str(key), attrs) for key, attrs in items.items()],
    }
