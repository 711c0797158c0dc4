"""Test the form jobs on hand-written edge-case and malformed documents, all of which are synthetic."""

import json

import pytest

from fleetfolio.forms import (
    inventory,
    pipeline,
    requests,
    responses,
    search,
    sync,
    transfer,
)
from fleetfolio.forms.stores import BY_CODE, BY_ID
from fleetfolio.plans.forms import SEARCH_ATTACHMENT, SEARCH_URL
from fleetfolio.plans.registry import PLANS
from fleetfolio.sources.inputs import read_input
from fleetfolio.sources.tables import get_latest_snapshot
from tests import form_model, odd_forms
from tests.odd_forms import (
    ERRORS_BY_RESPONSE,
    FIELDS,
    build_item_json,
    build_response_rows,
)
from tests.support import START, assert_rows_equal, create_table_df, collect_tuples


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("odd_forms")
    for name, rows in odd_forms.tables().items():
        create_table_df(spark, name, *rows).coalesce(2).write.parquet(
            f"{directory}/{name}.parquet"
        )
    return str(directory)


@pytest.mark.parametrize(
    "name", [name for name in PLANS if "forms" in name and hasattr(form_model, name)]
)
def test_plan_matches_reference_model_on_edge_cases(spark, odd_dir, name):
    expected = list(getattr(form_model, name)(odd_dir))
    assert expected
    assert_rows_equal(PLANS[name](spark, odd_dir), expected)


def test_sync_is_idempotent_and_reports_skipped_records(spark, odd_dir, tmp_path):
    input_dfs = [
        read_input(spark, odd_dir, name) for name in ("form_listings", "form_details")
    ]
    for batch in ("monday", "monday", "tuesday"):
        items_df = sync.sync_forms(
            *input_dfs, f"{tmp_path}/store", f"{tmp_path}/skipped", batch
        )
        assert_rows_equal(
            items_df, dict(form_model.expected_synced_forms(odd_dir)).items()
        )
    expected_skipped = [
        row[:3]
        for row in form_model.forms_listing_validate(odd_dir)
        if row[2] != "valid"
    ]
    expected_skipped += [
        (index, None, error) for index, error in enumerate(ERRORS_BY_RESPONSE.values())
    ]
    assert_rows_equal(
        sync.skipped_table(spark, f"{tmp_path}/skipped").read(), expected_skipped * 2
    )


def test_health_check_flags_items_that_need_special_handling(spark):
    large_numbers_json = '{"a":{"N":"1e1000"},"b":{"L":[{ "N" : "-2.5E-012345" },{"N":"1e999"},{"N":"1e0400"}]}}'
    cases = {
        '{"id":{"L":[]}}': (True, False, 0),
        large_numbers_json: (True, False, 2),
        json.dumps({"quoted": {"S": large_numbers_json * 50}}): (True, False, 0),
        '{"a":' + '{"L":[' * 600 + '{"N":"1e5000"}' + "]}" * 600 + "}": (True, True, 1),
        large_numbers_json[:-1]: (False, None, None),
        '{"a":{"S":5}}': (False, None, None),
        None: (False, None, None),
    }
    health_df = inventory.check_item_health(
        create_table_df(spark, "forms_by_id", *enumerate(cases)), BY_ID
    )
    expected = [
        ("id", str(key), attrs and len(attrs), *cases[attrs])
        for key, attrs in enumerate(cases)
    ]
    assert_rows_equal(health_df, expected)


def test_health_check_covers_all_items_in_both_stores(spark, sample_dir):
    expected = [
        (store, str(key), len(attrs.encode()), True, False, 0)
        for store in form_model.STORE_KEY_ATTRIBUTES
        for key, attrs in form_model.stored(sample_dir, store).items()
    ]
    assert_rows_equal(PLANS["forms_item_health"](spark, sample_dir), expected)


def test_sync_preview_ignores_key_order_whitespace_and_escapes(spark, odd_dir):
    input_dfs = [
        read_input(spark, odd_dir, name) for name in ("form_listings", "form_details")
    ]
    reformatted_items = {
        code: json.dumps(dict(reversed(json.loads(attrs).items())), indent=1)
        for code, attrs in form_model.expected_synced_forms(odd_dir)
    }
    preview_df = sync.preview_sync(
        *input_dfs, create_table_df(spark, "forms_by_code", *reformatted_items.items())
    )
    assert set(collect_tuples(preview_df, "action", "changed")) == {("unchanged", "")}


def test_apply_requests_is_incremental_and_idempotent(spark, tiny_dir, tmp_path):
    request_log = [
        tuple(row.values()) for row in form_model.read_store_requests(tiny_dir, "code")
    ]
    store_path = f"{tmp_path}/store"
    rejections_path = f"{tmp_path}/rejections"
    BY_CODE.table(spark, store_path).replace(
        read_input(spark, tiny_dir, "forms_by_code")
    )
    for batch in (request_log[:30], request_log[30:], request_log[30:]):
        items_df = requests.apply_requests(
            create_table_df(spark, "form_requests", *batch),
            BY_CODE,
            store_path,
            rejections_path,
        )
    assert_rows_equal(items_df, form_model.forms_apply_requests(tiny_dir))


def test_store_search_writes_full_documents_only_when_matched(spark, odd_dir, tmp_path):
    items_df = read_input(spark, odd_dir, "forms_by_id")
    result = search.search_store(items_df, SEARCH_ATTACHMENT, f"{tmp_path}/some")
    assert (result.scanned, result.matched) == (items_df.count(), 3)
    assert_rows_equal(
        spark.read.text(f"{tmp_path}/some"), collect_tuples(result.matches, "doc")
    )
    assert search.search_store(items_df, "F_.*pdf", f"{tmp_path}/none").matched == 0
    assert not (tmp_path / "none").exists()


def test_page_search_reports_invalid_responses(spark, odd_dir, tmp_path):
    pages_df = read_input(spark, odd_dir, "form_search_pages")
    result = search.search_pages(
        pages_df,
        ["report"],
        48260,
        SEARCH_URL,
        f"{tmp_path}/none",
        f"{tmp_path}/errors",
    )
    page_entries = [
        *odd_forms.INVALID_FIELDS,
        *odd_forms.FORMS,
        *odd_forms.FORM_VARIANTS,
        odd_forms.EDGE_CASE_FORM,
    ]
    assert (result.scanned, result.matched) == (len(page_entries), 0)
    assert not (tmp_path / "none").exists()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/errors"), enumerate(ERRORS_BY_RESPONSE.values())
    )


def test_capped_search_returns_lowest_ids_per_segment(spark, tmp_path):
    ids = [*range(-15, 400, 8), 2]
    items_df = create_table_df(
        spark,
        "forms_by_id",
        *((key, build_item_json(decode_template=FIELDS)) for key in ids),
        (-23, build_item_json()),
    )
    matches_df = search.search_capped(items_df, ".pdf", 3, f"{tmp_path}/kept")
    assert_rows_equal(matches_df, [(-15, 1, 1), (-7, 1, 2), (1, 1, 3), (2, 2, 1)])
    assert sorted(
        json.loads(line)["id"]
        for (line,) in collect_tuples(spark.read.text(f"{tmp_path}/kept"))
    ) == [-15, -7, 1, 2]


def test_list_children_returns_lowest_digit_only_ids(spark):
    forms = [
        {"id": key, "type": "note", "parent_form_id": 1, "decode_template": []}
        for key in (11, "10", 9, 8.0)
    ]
    pages_df = create_table_df(
        spark, "form_search_pages", *build_response_rows(json.dumps(forms))
    )
    children_df = responses.list_children(
        pages_df, ["note"], 1, limit=2, with_template=False
    )
    assert_rows_equal(
        children_df.select("id", "doc"),
        [
            (9, '{"id":9,"parent_form_id":1,"type":"note"}'),
            (10, '{"id":"10","parent_form_id":1,"type":"note"}'),
        ],
    )


def test_export_reports_undecodable_items(spark, odd_dir, tmp_path):
    documents_df = transfer.export_documents(
        read_input(spark, odd_dir, "forms_by_id"), BY_ID, str(tmp_path)
    )
    assert_rows_equal(
        spark.read.text(f"{tmp_path}/documents"),
        collect_tuples(documents_df.dropna(), "doc"),
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/unreadable"),
        [("id", key) for key in ("90", "93", "97", "100")],
    )


def test_exported_items_can_be_imported_as_a_store(spark, tmp_path):
    rows = [(1, "two\nlines", 120.0), (2, "", None), (None, "x", 1.0)]
    transfer.export_items(
        spark.createDataFrame(rows, "id long, text string, n double"),
        "id",
        f"{tmp_path}/items",
    )
    (tmp_path / "items" / "damaged.txt").write_text('{"id":\n')
    (tmp_path / "items" / "repeats.txt").write_text(
        "\n".join(build_item_json(id=3, n=number) for number in (9, 5))
    )
    for _ in range(2):
        lines_df = transfer.read_lines(spark, f"{tmp_path}/items")
        transfer.import_items(
            lines_df, BY_ID, f"{tmp_path}/store", f"{tmp_path}/errors"
        )
    expected = [
        (1, build_item_json(n=120, text="two\nlines")),
        (2, build_item_json(n=None, text="")),
        (3, build_item_json(n=5)),
    ]
    assert_rows_equal(BY_ID.read(spark, f"{tmp_path}/store"), expected)
    quarantined_df = spark.read.parquet(
        get_latest_snapshot(spark, f"{tmp_path}/errors")
    )
    assert_rows_equal(
        quarantined_df.select("line", "status"), [('{"id":', "not_object")]
    )


def build_nested_item(depth, leaf_json='{"S":"[{"}'):
    return (
        build_item_json(decode_template=FIELDS[:1])[:-1]
        + ',"nest":'
        + '{"L":[' * depth
        + leaf_json
        + "]}" * depth
        + "}"
    )


def test_search_finds_items_exceeding_spark_parser_depth_limit(spark):
    items_df = create_table_df(
        spark,
        "forms_by_id",
        (1, build_nested_item(600)),
        (2, build_nested_item(600, '{"S":"x"},')),
        (3, build_nested_item(3)),
    )
    matches = dict(
        collect_tuples(search.find_in_store(items_df, SEARCH_ATTACHMENT).matches)
    )
    assert set(matches) == {1, 3} and matches[1].endswith(
        "[" * 600 + '"[{"' + "]" * 600 + "}"
    )


def update_all_items(spark, base_dir, items, payload):
    BY_ID.table(spark, f"{base_dir}/store").replace(
        create_table_df(spark, "forms_by_id", *items.items())
    )
    requests_df = create_table_df(
        spark,
        "form_requests",
        *((key, START, "id", "update", str(key), payload) for key in items),
    )
    return requests.apply_requests(
        requests_df, BY_ID, f"{base_dir}/store", f"{base_dir}/rejections"
    )


def test_update_preserves_attributes_at_any_nesting_depth(spark, tmp_path):
    items = {depth: build_nested_item(depth) for depth in (3, 600, 20_000)}
    expected = [(key, attrs[:-1] + ',"z":{"S":"1"}}') for key, attrs in items.items()]
    assert_rows_equal(update_all_items(spark, tmp_path, items, '{"z":"1"}'), expected)


def test_simple_updates_bypass_codec(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(requests, "written_attrs")
    updated_df = update_all_items(
        spark,
        tmp_path,
        {1: build_item_json(b=[1, "é"], z="old"), 2: "broken"},
        '{"z":"new","a":"\\u00e9"}',
    )
    assert_rows_equal(
        updated_df,
        [
            (1, build_item_json(a="é", b=[1, "é"], z="new")),
            (2, build_item_json(a="é", z="new")),
        ],
    )


def test_refresh_and_search_is_idempotent(spark, odd_dir, tmp_path):
    input_dfs = [
        read_input(spark, odd_dir, name)
        for name in ("form_listings", "form_details", "form_requests")
    ]
    store_path = f"{tmp_path}/store"
    reports_path = f"{tmp_path}/reports"
    BY_CODE.table(spark, store_path).replace(
        read_input(spark, odd_dir, "forms_by_code")
    )
    assert (
        pipeline.refresh_and_search(
            *input_dfs, store_path, reports_path, "nowhere"
        ).matched
        == 0
    )
    assert not (tmp_path / "reports" / "matches").exists()
    items = collect_tuples(BY_CODE.read(spark, store_path))
    assert pipeline.refresh_and_search(
        *input_dfs, store_path, reports_path, SEARCH_ATTACHMENT
    ).scanned == len(items)
    assert_rows_equal(BY_CODE.read(spark, store_path), items)
    assert_rows_equal(
        spark.read.text(f"{reports_path}/matches"),
        [(doc,) for _, doc in form_model.forms_end_to_end(odd_dir)],
    )
