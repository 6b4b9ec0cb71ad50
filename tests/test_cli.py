import pytest

from tests.helpers import rows_of
from tillstar.cli import main
from tillstar.registry import JOBS

pytestmark = pytest.mark.usefixtures("spark")


def test_list_command_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)
    assert all(description.endswith(".") for description in descriptions.values())


def test_metrics_and_search_commands_save_results(sample_root, lake):
    options = [
        "--data",
        str(sample_root / "sf0.001"),
        "--lake",
        lake.path,
        "--save-as",
        "answer",
    ]
    main(
        ["metrics", "customer_count", "--by", "tier", "--where", "tier=Gold", *options]
    )
    assert rows_of(lake.table("answer").read(), "tier") == [("Gold",)]
    main(["metrics", "total_credits", "--model", "cost", *options])
    assert lake.table("answer").read().count() == 1
    main(["search", "the policy", "--where", "state=Open", *options])
    assert lake.table("answer").read().count() == 5


def test_rejects_batch_id_for_jobs_that_do_not_support_it(capsys):
    with pytest.raises(SystemExit):
        main(["run", "budget_status", "--data", "anywhere", "--batch-id", "b_1"])
    assert "takes no --batch-id" in capsys.readouterr().err
