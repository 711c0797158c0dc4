"""Pure-Python, record-at-a-time reference implementations used to verify the Spark form jobs.

Each function named after a plan takes a directory of input tables and returns that plan's expected rows.
"""

import json
import re
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal

from tests.support import read_input_records

SYNC_CODE_ATTRIBUTE = "code_synchronisations"
STORE_KEY_ATTRIBUTES = {"code": SYNC_CODE_ATTRIBUTE, "id": "id"}


def load(text):
    def parse_number(literal):
        return (
            int(Decimal(literal))
            if Decimal(literal) == int(Decimal(literal))
            else Decimal(literal)
        )

    try:
        return json.loads(text, parse_float=parse_number)
    except (TypeError, ValueError):
        return None


def dump_json(value):
    def encode_decimal(number):
        return f"<exactly>{number:f}".rstrip("0")

    text = json.dumps(
        value,
        ensure_ascii=False,
        sort_keys=True,
        separators=(",", ":"),
        default=encode_decimal,
    )
    return re.sub('"<exactly>([^"]*)"', r"\1", text)


def get(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def as_list(value):
    return value if isinstance(value, list) else []


def tag(value):
    if value is None:
        return {"NULL": True}
    if isinstance(value, list):
        return {"L": list(map(tag, value))}
    if isinstance(value, dict):
        return {"M": dict(zip(value, map(tag, value.values())))}
    if isinstance(value, bool):
        return {"BOOL": value}
    return {"S": value} if isinstance(value, str) else {"N": dump_json(value)}


def untag(value):
    if "L" in value:
        return list(map(untag, value["L"]))
    if "M" in value:
        return dict(zip(value["M"], map(untag, value["M"].values())))
    return load(value["N"]) if "N" in value else value.get("S", value.get("BOOL"))


def as_text(value):
    if isinstance(value, bool):
        return "1" if value else ""
    return value if isinstance(value, str) else dump_json(value)


def flatten_types(value):
    if isinstance(value, list):
        value = {str(position): element for position, element in enumerate(value)}
    if not isinstance(value, dict):
        return as_text(value)
    members = {name: flatten_types(member) for name, member in value.items()}
    return (
        list(members.values())
        if members and list(members) == list(map(str, range(len(members))))
        else members
    )


def stored(data_dir, store):
    return {
        row[STORE_KEY_ATTRIBUTES[store]]: row["attrs"]
        for row in read_input_records(data_dir, f"forms_by_{store}")
    }


def document(store, key, attrs):
    return (
        None
        if load(attrs) is None
        else {**untag({"M": load(attrs)}), STORE_KEY_ATTRIBUTES[store]: key}
    )


def serialize_document(store, key, attrs):
    decoded = document(store, key, attrs)
    return decoded and dump_json(decoded)


def parse_non_negative_long(text):
    return (
        int(text) if re.fullmatch("[0-9]+", text or "") and int(text) < 2**63 else None
    )


def read_store_requests(data_dir, store):
    requests = sorted(
        read_input_records(data_dir, "form_requests"), key=lambda row: row["seq"]
    )
    return [row for row in requests if row["store"] == store]


def validate_write_request(request):
    """Return the parsed key and validation outcome of a write request."""
    store = request["store"]
    op = request["op"]
    payload = load(request["payload"])
    key = (
        parse_non_negative_long(request["item_key"])
        if store == "id"
        else request["item_key"] or None
    )
    if op not in ("update", "delete") and (store, op) != ("code", "put"):
        return key, "unknown_op"
    if key is None:
        return key, "bad_key"
    if op == "delete":
        return key, "accepted"
    if not isinstance(payload, dict):
        return key, "payload_not_object"
    if STORE_KEY_ATTRIBUTES[store] in payload:
        return key, "payload_names_key"
    types = [type(value) for value in payload.values()]
    has_valid_types = (
        set(types) == {str} if store == "id" else types in ([str], [int], [Decimal])
    )
    return key, "accepted" if op == "put" or has_valid_types else "unfit_attributes"


def replay(items, requests):
    items = dict(items)
    for request in requests:
        key, outcome = validate_write_request(request)
        if outcome == "accepted" and request["op"] == "delete":
            items.pop(key, None)
        elif outcome == "accepted":
            existing_attrs = load(items.get(key)) if request["op"] == "update" else None
            items[key] = dump_json(
                {**(existing_attrs or {}), **tag(load(request["payload"]))["M"]}
            )
    return list(items.items())


def replay_store_requests(data_dir, store, *ops):
    return replay(
        stored(data_dir, store),
        [row for row in read_store_requests(data_dir, store) if row["op"] in ops],
    )


def forms_put(data_dir):
    return replay_store_requests(data_dir, "code", "put")


def forms_set_attribute(data_dir):
    return replay_store_requests(data_dir, "code", "update")


def forms_patch_by_id(data_dir):
    return replay_store_requests(data_dir, "id", "update")


def forms_apply_requests(data_dir):
    return replay_store_requests(data_dir, "code", "put", "update", "delete")


def stream_forms_requests(data_dir):
    return replay_store_requests(data_dir, "id", "update", "delete")


def forms_write_outcomes(data_dir):
    groups = {}
    for request in read_input_records(data_dir, "form_requests"):
        key, outcome = validate_write_request(request)
        groups.setdefault((request["store"], request["op"], outcome), []).append(key)
    return [
        (*group, len(keys), len(set(keys) - {None}))
        for group, keys in groups.items()
        if group[1] != "get"
    ]


def expected_get_responses(data_dir, store, parse_key):
    items = stored(data_dir, store)
    lookups = [
        (row["seq"], parse_key(row["item_key"]))
        for row in read_store_requests(data_dir, store)
        if row["op"] == "get"
    ]
    return [
        (seq, key, key in items, serialize_document(store, key, items.get(key)))
        for seq, key in lookups
    ]


def forms_get_by_code(data_dir):
    return expected_get_responses(data_dir, "code", lambda raw_key: raw_key)


def forms_get_by_id(data_dir):
    def parse_leading_int(raw_key):
        prefix_match = re.match(" *[-+]?[0-9]+", raw_key or "")
        return int(prefix_match[0]) if prefix_match else 0

    return expected_get_responses(data_dir, "id", parse_leading_int)


def parse_identifier(value):
    return (
        as_text(value)
        if value and value != "0" and not isinstance(value, list | dict)
        else None
    )


def listed(data_dir):
    for row in sorted(
        read_input_records(data_dir, "form_listings"),
        key=lambda row: row["response_id"],
    ):
        for pos, form in enumerate(as_list(get(load(row["body"]), "myforms"))):
            yield row["response_id"], pos, form, parse_identifier(
                get(form, "id")
            ), parse_identifier(get(form, SYNC_CODE_ATTRIBUTE))


def read_templates(data_dir):
    details = sorted(
        read_input_records(data_dir, "form_details"), key=lambda row: row["response_id"]
    )
    return {
        row["form_id"]: get(load(row["body"]), "myform", "decode_template")
        for row in details
    }


def forms_listing_validate(data_dir):
    templates = read_templates(data_dir)
    for response_id, pos, form, form_id, code in listed(data_dir):
        if form_id and code:
            template_status = (
                "no_response"
                if form_id not in templates
                else "unusable" if templates[form_id] is None else "found"
            )
            yield response_id, pos, "valid", form_id, code, template_status
        else:
            status = (
                "not_object"
                if not isinstance(form, dict)
                else "bad_code" if form_id else "bad_id"
            )
            yield response_id, pos, status, None, None, None


def expected_synced_forms(data_dir):
    templates = read_templates(data_dir)
    for _, _, form, form_id, code in listed(data_dir):
        if form_id and code:
            form["template"] = (
                [] if templates.get(form_id) is None else templates[form_id]
            )
            attrs = {
                name: value
                for name, value in form.items()
                if value is not None and name != SYNC_CODE_ATTRIBUTE
            }
            yield code, dump_json(
                {name: tag(flatten_types(value)) for name, value in attrs.items()}
            )


def forms_sync(data_dir):
    return (stored(data_dir, "code") | dict(expected_synced_forms(data_dir))).items()


def forms_sync_preview(data_dir):
    existing = stored(data_dir, "code")
    upserts = list(expected_synced_forms(data_dir))
    incoming = dict(upserts)
    counts = Counter(code for code, _ in upserts)
    for code in existing | incoming:
        if code in existing and code in incoming:
            old_attrs, new_attrs = load(existing[code]) or {}, load(incoming[code])
            changed = sorted(
                name
                for name in old_attrs | new_attrs
                if old_attrs.get(name) != new_attrs.get(name)
            )
            yield code, "replace" if changed else "unchanged", counts[code], ",".join(
                changed
            )
        else:
            yield code, "insert" if code in incoming else "unlisted", counts[code], ""


def mentions(fields, term):
    values = (get(field, "field_value") for field in as_list(fields))
    return sum(isinstance(value, str) and term in value for value in values)


def count_section_mentions(template, term):
    return sum(
        mentions(get(element, "sections"), term) for element in as_list(template)
    )


def children(data_dir):
    for row in sorted(
        read_input_records(data_dir, "form_search_pages"),
        key=lambda row: row["response_id"],
    ):
        body = load(row["body"])
        for pos, form in enumerate(as_list(body) or as_list(get(body, "data"))):
            if get(form, "type") in ("note", "report") and get(
                form, "parent_form_id"
            ) in (48260, "48260"):
                yield row["response_id"], pos, form


def forms_api_search(data_dir):
    for response_id, pos, form in children(data_dir):
        if count_section_mentions(
            form.get("decode_template"), "https://media.example/play?v=k7Qz&n=3"
        ):
            yield response_id, pos, dump_json(form)


def forms_filter_listing(data_dir):
    latest = {
        parse_non_negative_long(str(form.get("id"))): (response_id, dump_json(form))
        for response_id, _, form in children(data_dir)
    }
    return [
        (form_id, *latest[form_id]) for form_id in sorted(latest.keys() - {None})[:600]
    ]


def forms_store_search(data_dir):
    for key, attrs in stored(data_dir, "id").items():
        if mentions(get(document("id", key, attrs), "decode_template"), "F_20473.pdf"):
            yield key, serialize_document("id", key, attrs)


def forms_end_to_end(data_dir):
    for code, attrs in replay(
        forms_sync(data_dir), read_store_requests(data_dir, "code")
    ):
        if mentions(get(document("code", code, attrs), "template"), "F_20473.pdf"):
            yield code, serialize_document("code", code, attrs)


def is_tagged(value):
    match list(value.items()) if isinstance(value, dict) else None:
        case [("S", str())] | [("BOOL", bool())] | [("NULL", True)]:
            return True
        case [("N", str(text))]:
            return bool(
                re.fullmatch(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", text)
            )
        case [("L", list(elements))]:
            return all(map(is_tagged, elements))
        case [("M", dict(members))]:
            return all(map(is_tagged, members.values()))
    return False


def extract_export_key(store, tagged_key):
    match store, tagged_key if is_tagged(tagged_key) else None:
        case "id", {"N": text} if (
            re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        ):
            return str(int(text))
        case "code", {"S": text} if text:
            return text
    return None


def forms_import_items(data_dir):
    loaded_keys = set()
    for row in sorted(
        read_input_records(data_dir, "form_export_lines"),
        key=lambda row: -row["line_id"],
    ):
        store, item = row["store"], load(row["line"])
        if not isinstance(item, dict):
            yield row["line_id"], store, "not_object", None, None
        elif (
            key := extract_export_key(
                store, item.pop(STORE_KEY_ATTRIBUTES.get(store), None)
            )
        ) is None:
            yield row["line_id"], store, "bad_key", None, None
        elif not is_tagged({"M": item}):
            yield row["line_id"], store, "bad_value", key, None
        elif (store, key) in loaded_keys:
            yield row["line_id"], store, "replaced", key, None
        else:
            loaded_keys.add((store, key))
            yield row["line_id"], store, "loaded", key, dump_json(item)


def forms_search_all_sources(data_dir):
    templates = [
        (store, key, get(document(store, key, attrs), attribute))
        for store, attribute in (("id", "decode_template"), ("code", "template"))
        for key, attrs in stored(data_dir, store).items()
    ]
    templates += [
        (
            "detail",
            row["response_id"],
            get(load(row["body"]), "myform", "decode_template"),
        )
        for row in read_input_records(data_dir, "form_details")
    ]
    for source, key, template in templates:
        match_counts = mentions(template, "F_20473.pdf"), count_section_mentions(
            template, "F_20473.pdf"
        )
        if any(match_counts):
            yield source, str(key), *match_counts


def forms_decode_export(data_dir):
    for store in STORE_KEY_ATTRIBUTES:
        for key, attrs in stored(data_dir, store).items():
            yield store, str(key), serialize_document(store, key, attrs)


def forms_attribute_census(data_dir):
    def iter_typed_paths(path, value):
        yield path, *value
        for name, member in value.get("M", {}).items():
            yield from iter_typed_paths(f"{path}.{name}", member)
        for element in value.get("L", []):
            yield from iter_typed_paths(f"{path}[]", element)

    occurrence_counts = Counter()
    document_counts = Counter()
    for store in STORE_KEY_ATTRIBUTES:
        for attrs in stored(data_dir, store).values():
            typed_paths = [
                (store, *typed_path)
                for name, value in (load(attrs) or {}).items()
                for typed_path in iter_typed_paths(name, value)
            ]
            occurrence_counts.update(typed_paths)
            document_counts.update(set(typed_paths))
    return [
        (*typed_path, count, document_counts[typed_path])
        for typed_path, count in occurrence_counts.items()
    ]


def expected_ancestry(parents):
    for node, parent in parents.items():
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        next_parent = parents[path[-1]]
        if next_parent in parents:
            yield node, parent, "cyclic", None, None
        else:
            yield node, parent, "rooted" if next_parent is None else "orphaned", path[
                -1
            ], len(path) - 1


def forms_hierarchy(data_dir):
    items = stored(data_dir, "id").items()
    return expected_ancestry(
        {
            key: parse_non_negative_long(
                str(get(document("id", key, attrs), "parent_form_id"))
            )
            for key, attrs in items
        }
    )


def forms_typed_table(data_dir):
    converters = {
        SYNC_CODE_ATTRIBUTE: str,
        "type": str,
        "parent_form_id": int,
        "account_name": str,
        "status": str,
        "is_locked": bool,
        "created_at": lambda text: datetime.fromisoformat(text).replace(tzinfo=UTC),
        "amount": float,
    }
    for key, attrs in stored(data_dir, "id").items():
        form = document("id", key, attrs) or {}
        yield key, *(
            None if form.get(name) is None else convert(form[name])
            for name, convert in converters.items()
        )


def vehicles_encode_export(data_dir):
    vehicles = read_input_records(data_dir, "served_vehicles")
    return [
        (row["vehicle_id"], dump_json(tag(load(dump_json(row)))["M"]))
        for row in vehicles
        if row["vehicle_id"]
    ]
