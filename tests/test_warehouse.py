"""Tests for backfills, dashboard requests, the document collection and the CLI."""

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import (
    FileStreamSource,
    make_cdc_message,
    get_parquet_mtimes,
    frame,
    get_physical_plan,
    rows,
    view,
)
from tillstream import cli
from tillstream.commands.registry import COMMANDS
from tillstream.plans.dimensions import Dimensions
from tillstream.plans.documents import build_request_schema
from tillstream.plans.ranges import Ranges
from tillstream.queries import documents, trade, traffic
from tillstream.schemas import (
    FILM,
    FILM_REQUEST,
    MESSAGE,
    ORDER_HEADER,
    ORDER_LINE,
    PAGE_VIEW,
    USER,
)
from tillstream.session import computed, configured
from tillstream.warehouse.backfill import (
    TypedDimension,
    backfill_daily_actives,
    backfill_wide_orders,
)
from tillstream.warehouse.collection import Collection
from tillstream.warehouse.serving import Dashboard
from tillstream.warehouse.tables import read_dimensions

DAY = "2024-06-18"


@pytest.fixture(scope="module")
def board(spark, tmp_path_factory):
    """Dashboard with four phone buyers aged 19, 20, 29 and 30. Orders are backfilled twice to check idempotency."""
    target = str(tmp_path_factory.mktemp("board"))
    users = frame(
        spark,
        USER,
        [(age, "FM"[age % 2], f"{2024 - age}-06-19") for age in (19, 20, 29, 30)],
    )
    headers = [
        {"id": age, "user_id": age, "create_time": f"{DAY} 23:59:59"}
        for age in (19, 20, 29, 30)
    ]
    headers += [
        {"id": 1, "user_id": 19, "create_time": "2024-06-17 10:00:00"},
        {"id": 2},
    ]
    ids = [header["id"] for header in headers]
    lines = [
        {
            "id": n,
            "order_id": n,
            "sku_name": f"Pro手机 no{n}",
            "split_total_amount": 1.0,
        }
        for n in ids
    ]
    for _ in range(2):
        order_dfs = frame(spark, ORDER_HEADER, headers), frame(spark, ORDER_LINE, lines)
        table = backfill_wide_orders(
            *order_dfs, target, Dimensions(users), "2024-06-19"
        )
    assert rows(table.read(), "create_date") == [
        (None,),
        ("2024-06-17",),
        *[(DAY,)] * 4,
    ]
    views = [
        view(1, "a", f"{DAY} 09:00"),
        view(2, "a", "2024-06-17 08:00"),
        view(3, "a", "2024-06-16 07:00"),
    ]
    backfill_daily_actives(frame(spark, PAGE_VIEW, views), target, Dimensions())
    return Dashboard(spark, target)


class TestBoard:
    def test_activity_reads_two_days(self, board):
        result = board.activity(DAY)
        assert rows(result.where("dau_today + dau_yesterday > 0")) == [
            ("08", 0, 1, 1),
            ("09", 1, 0, 1),
        ]
        assert len(result.inputFiles()) == 2

    def test_sales_returns_all_age_bands_unless_nothing_matches(self, board):
        assert rows(board.sales(DAY, "手机", "age")) == [
            ("20到29岁", 2.0),
            ("20岁以下", 1.0),
            ("30岁以上", 1.0),
        ]
        assert rows(board.sales(DAY, "no29", "age"), "amount") == [
            (0.0,),
            (0.0,),
            (1.0,),
        ]
        assert rows(board.sales(DAY, "nothing", "age")) == []

    def test_sales_reads_one_date_partition(self, board):
        result = board.sales(DAY, "pro", "gender")
        assert rows(result) == [("女", 2.0), ("男", 2.0)]
        assert all(f"create_date={DAY}" in path for path in result.inputFiles())
        assert rows(board.sales_by_fields(DAY, "pro", "create_hour")) == [
            ("create_hour", "23", 1, 4, 4.0)
        ]

    def test_sales_by_fields_excludes_null_ids_but_keeps_zero(self, spark, tmp_path):
        headers = [
            {"id": n, "user_id": user, "create_time": f"{DAY} 10:00:00"}
            for n, user in ((1, None), (2, 0))
        ]
        lines = [
            {"id": n, "order_id": n, "sku_name": "pro", "split_total_amount": 1.0}
            for n in (1, 2)
        ]
        order_dfs = frame(spark, ORDER_HEADER, headers), frame(spark, ORDER_LINE, lines)
        backfill_wide_orders(*order_dfs, str(tmp_path), Dimensions())
        dashboard = Dashboard(spark, str(tmp_path))
        assert rows(dashboard.order_lines(DAY), "user_id", "sku_id") == [(0, 0), (0, 0)]
        assert rows(dashboard.sales_by_fields(DAY, "pro", "user_id", "sku_id")) == [
            ("user_id", "0", 1, 1, 1.0)
        ]

    def test_word_search_is_paginated_and_highlighted(self, spark, board):
        page = board.search_words(
            DAY,
            "手机 pro",
            frame(spark, "word string", [("手机",)]),
            page_no=2,
            page_size=3,
        )
        assert page.total == 4
        assert rows(page.rows, "hit_rank", "sku_name") == [
            (4, "<em>Pro</em><em>手机</em> no19")
        ]

    def test_search_paginates_hits_and_reports_total_on_every_page(self, board):
        pages = [
            board.search(DAY, "手机", page_no, page_size=3) for page_no in (1, 2, 3)
        ]
        ranks = [rows(page.rows, "hit_rank", "detail_id") for page in pages]
        assert ranks == [[(1, 19), (2, 20), (3, 29)], [(4, 30)], []]
        assert [page.total for page in pages] == [4, 4, 4]

    def test_missing_day_or_phrase_without_tokens_returns_empty_results(self, board):
        assert rows(board.activity("2030-01-01")) == [
            (f"{hour:02d}", 0, 0, 0) for hour in range(24)
        ]
        assert rows(board.sales("2030-01-01", "手机", "gender")) == []
        for hits in (board.search("2030-01-01", "手机"), board.search(DAY, " …")):
            assert (rows(hits.rows), hits.total) == ([], 0)

    @pytest.mark.parametrize(
        "ask",
        [
            lambda board: board.activity("2024-06-31"),
            lambda board: board.sales("../x", "手机", "age"),
            lambda board: board.sales(DAY, "手机", "height"),
            lambda board: board.sales_by_fields(DAY, "手机", "height"),
            lambda board: board.search(DAY, "手机", page_no=0),
            lambda board: board.search(DAY, "手机", page_size=0),
        ],
    )
    def test_invalid_requests_raise_value_error(self, board, ask):
        with pytest.raises(ValueError):
            ask(board)


@pytest.mark.parametrize(
    ("days", "spans"),
    [(None, (7,)), (0, (7,)), (-3, (7,)), (1, (1,)), ([30, 0, 7], (7, 30))],
)
def test_missing_or_non_positive_period_defaults_to_seven_days(days, spans):
    assert Ranges.before("2024-06-19", days).spans == spans


def test_dashboard_date_filters_are_pushed_down(spark, small_shop):
    daily_views = traffic.pv_by_day(spark, small_shop.path, "2024-06-10", days=None)
    assert [day for day, _ in rows(daily_views)] == [
        f"2024-06-0{day}" for day in range(3, 10)
    ]
    assert "GreaterThanOrEqual(ts," in get_physical_plan(daily_views)
    assert "ReadSchema: struct<log_id:bigint,ts:bigint>" in get_physical_plan(
        daily_views
    )
    assert rows(trade.order_totals(spark, small_shop.path, "2020-01-01", 3)) == [
        (3, 0, 0.0, 0)
    ]


def test_small_batch_does_not_shuffle_large_user_table(spark, large_shop):
    batch = frame(
        spark,
        PAGE_VIEW,
        [view(1, "a", DAY, user_id="1"), view(2, "b", DAY, user_id="01")],
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}), computed(
        batch
    ):
        users = read_dimensions(spark, large_shop.path, needed_by=batch).users
        plan = get_physical_plan(users)
        assert "Exchange" not in plan[: plan.index("FileScan")]
        assert rows(users, "id") == [(1,)]


def test_stale_changes_and_snapshot_do_not_overwrite_newer_changes(spark, tmp_path):
    users = TypedDimension(spark, str(tmp_path), "user_info", ["gender"])
    older = make_cdc_message(1, "user_info", "update", id="7", gender="M")
    newer = make_cdc_message(2, "user_info", "delete", id=7)
    users.merge(frame(spark, MESSAGE, [older, newer]))
    users.merge(frame(spark, MESSAGE, [older]))
    users.load_snapshot(frame(spark, USER, [(7, "F"), (8, "F")]))
    assert rows(users.read()) == [("7", None, True), ("8", "F", False)]


class TestCollection:
    @pytest.fixture
    def films(self, spark, tmp_path):
        return Collection(spark, str(tmp_path), FILM).load(
            frame(spark, FILM, [("a", "One", 5.0), ("b", "Two", None)])
        )

    def test_applies_writes_in_order_and_records_failures(self, spark, films):
        requests = [
            (1, "delete", "a"),
            (2, "update", "a", "Ghost", None, None, ["name"]),
            (3, "put", "c", "Three", 3.0),
            (4, "update", "c", "Unset", None, None, ["score"]),
            (5, "put", None),
            (6, "update", "z"),
            (7, "get", "c"),
            (8, "get", "a"),
        ]
        for _ in range(2):
            films.apply(frame(spark, FILM_REQUEST, requests), batch="only")
            assert rows(films.read(), "id", "name", "score") == [
                ("b", "Two", None),
                ("c", "Three", None),
            ]
        assert rows(films.failures.read(), "seq", "reason") == [
            (2, "not_found"),
            (5, "no_id"),
            (6, "not_found"),
        ]
        responses = films.get(frame(spark, FILM_REQUEST, requests))
        assert rows(responses, "seq", "found", "name") == [
            (7, True, "Three"),
            (8, False, None),
        ]

    def test_repeated_append_inserts_documents_again(self, spark, films):
        posts = frame(
            spark, FILM_REQUEST, [(1, "post", "a", "New"), (2, "post", None, "New")]
        )
        inserted_ids = rows(films.append(posts), "id") + rows(films.append(posts), "id")
        assert rows(films.read().where("name = 'New'"), "id") == sorted(
            set(inserted_ids)
        )
        assert films.read().count() == 6

    def test_update_where_binds_parameters_and_uses_pre_update_values(self, films):
        # Synthetic SQL injection attempt.
        injection = "') OR 1=1 -- {x} ${y} :low \\"
        assignments = {
            "score": "score + params.low",
            "name": "concat(score, params.text)",
        }
        updated = films.update_where(
            "score >= params.low", assignments, {"low": 5, "text": injection}
        )
        assert (updated.count, rows(updated.ids)) == (1, [("a",)])
        assert rows(films.read(), "name", "score") == [
            (f"5.0{injection}", 10.0),
            ("Two", None),
        ]
        assert films.replace_term("name", "two", "x").count == 0
        with pytest.raises(ValueError):
            films.update_where(lit(True), {"id": "'same'"})

    def test_post_requests_generate_unique_ids(self, spark, odd_shop):
        result = documents.append_auto_id(spark, odd_shop.path).collect()
        expected = odd_shop.rows(
            "SELECT id, NULL, name, score FROM films "
            "UNION ALL SELECT NULL, seq, name, score FROM film_requests WHERE op = 'post'"
        )
        assert {(row.old_id, row.seq, row.name, row.score) for row in result} == set(
            expected
        )
        assert len({row.id for row in result if row.id}) == len(result) == len(expected)


class TestCommandLine:
    def test_every_command_has_help(self, capsys):
        parser = cli.build_parser()
        for group, commands in COMMANDS.items():
            for argv in ([group], *([group, name] for name in commands)):
                with pytest.raises(SystemExit, match="0"):
                    parser.parse_args([*argv, "--help"])
        assert "--progress" in capsys.readouterr().out

    def test_request_prints_result(self, spark, board, capsys):
        cli.main(
            [
                "ask",
                "search",
                "--target",
                board.target,
                "--day",
                DAY,
                "--phrase",
                "no19",
                "--page-no",
                "1",
            ],
            spark,
        )
        stdout = capsys.readouterr().out
        assert "total: 1" in stdout and "<em>no19</em>" in stdout

    def test_invalid_request_exits_with_error_message(self, spark, tmp_path, capsys):
        with pytest.raises(SystemExit, match="2"):
            cli.main(
                ["ask", "activity", "--target", str(tmp_path), "--day", DAY], spark
            )
        assert "no keyed table" in capsys.readouterr().err

    def test_query_writes_result_to_parquet(self, spark, small_shop, tmp_path):
        options = [
            "--data-dir",
            small_shop.path,
            "--days",
            "7",
            "30",
            "--rows",
            "2",
            "--out",
            f"{tmp_path}/out",
        ]
        cli.main(["query", "top_brands", *options], spark)
        assert rows(spark.read.parquet(f"{tmp_path}/out"), "days", "place") == [
            (7, 1),
            (7, 2),
            (30, 1),
            (30, 2),
        ]

    def test_reads_options_from_file(self, spark, board, tmp_path, capsys):
        args_file = tmp_path / "sales.args"
        args_file.write_text(
            f'--target {board.target}  # the warehouse\n--day {DAY}\n--phrase "pro no20"\n'
        )
        cli.main(["ask", "sales", f"@{args_file}", "--grouping", "gender"], spark)
        stdout = capsys.readouterr().out
        assert "女" in stdout and "男" not in stdout

    def test_modifies_and_searches_collection_with_custom_schema(
        self, spark, tmp_path, capsys
    ):
        book_ddl = "id string, title string, pages long"
        books = FileStreamSource(tmp_path / "books", StructType.fromDDL(book_ddl))
        books.send(("a", "Deep Sea", 300), ("b", "draft", 200), ("c", "Sea Shanty", 20))
        requests = FileStreamSource(
            tmp_path / "requests", build_request_schema(books.schema)
        )
        requests.send(
            (1, "post", None, "Sea Salt", 100), (2, "delete", "a"), (3, "update", "a")
        )

        def run_command(command, *options):
            cli.main(
                [
                    "documents",
                    command,
                    "--target",
                    f"{tmp_path}/shelf",
                    "--schema",
                    book_ddl,
                    *options,
                ],
                spark,
            )
            return capsys.readouterr().out

        with pytest.raises(SystemExit, match="2"):
            run_command("get", "--ids", "a")
        run_command("load", "--documents", books.path)
        for _ in range(2):
            assert (
                run_command(
                    "write", "--requests", requests.path, "--batch", "monday"
                ).count("not_found")
                == 1
            )
        assert (
            run_command(
                "replace", "--field", "title", "--term", "draft", "--value", "Open Sea"
            )
            == "updated: 1\n"
        )
        assert "Open Sea" in run_command("get", "--ids", "a", "b")
        stdout = run_command(
            "search",
            "--field",
            "title",
            "--phrase",
            "sea",
            "--where",
            "pages >= 100",
            "--sort-by",
            "pages",
        )
        assert "total: 2" in stdout and stdout.index(
            "Open <em>Sea</em>"
        ) < stdout.index("<em>Sea</em> Salt")

    def test_static_routing_lists_must_be_copied_before_editing(
        self, spark, small_shop, tmp_path, capsys
    ):
        static_rules_path = f"{small_shop.path}/route_rules.parquet"
        with pytest.raises(SystemExit, match="2"):
            cli.main(
                [
                    "admin",
                    "routes",
                    "--rules",
                    static_rules_path,
                    "--add",
                    "sku_info:dim",
                ],
                spark,
            )
        edit_args = ["--add", "sku_info:dim", "--remove", "cart_info:fact"]
        cli.main(
            [
                "admin",
                "routes",
                "--rules",
                f"{tmp_path}/rules",
                "--load",
                static_rules_path,
                *edit_args,
            ],
            spark,
        )
        stdout = capsys.readouterr().out
        assert "sku_info" in stdout and "cart_info" not in stdout
        assert get_parquet_mtimes(tmp_path)
