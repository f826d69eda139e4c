import pytest

from riskloom import cli
from riskloom.operators.drift import DriftRules
from riskloom.plans import drift
from riskloom.streaming.payments import repayment_features
from tests.helpers import collect_sorted, write_rows


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.find_jobs()) > 100
    assert all(line.endswith(".") for line in lines)


def test_parse_options_handles_json_strings_and_nested_fields():
    options = cli.parse_options(
        drift.drift_by_segment, ["segment=occupation", "rules.distance_limit=0.2"]
    )
    assert options == {"segment": "occupation", "rules": DriftRules(distance_limit=0.2)}


@pytest.mark.parametrize(
    "job, assignments, fault",
    [
        (drift.drift_report, ["bins=3"], "no option bins"),
        (drift.drift_report, ["rules.limit=3"], "no field limit"),
        (lambda spark, data_dir, *, model: None, [], "needs --set model"),
    ],
)
def test_invalid_options_raise_descriptive_errors(job, assignments, fault):
    with pytest.raises(ValueError, match=fault):
        cli.parse_options(job, assignments)


def test_run_command_writes_result_table(tiny, store):
    cli.main(
        [
            "run",
            "random_split",
            "--data",
            tiny,
            "--output",
            store.location,
            "--set",
            "fraction=0.1",
        ]
    )
    side_counts_df = store.read_table("random_split_result").groupBy("side").count()
    assert collect_sorted(side_counts_df) == [("current", 25), ("reference", 225)]


def test_stream_command_processes_input_files(store, tmp_path):
    write_rows(
        tmp_path / "inbox" / "a.parquet",
        "installments_payments",
        [{"sk_id_prev": 1, "sk_id_curr": 7}] * 2,
    )
    cli.main(
        [
            "stream",
            "repayment_features",
            "--inbox",
            str(tmp_path / "inbox"),
            "--output",
            store.location,
        ]
    )
    assert collect_sorted(
        repayment_features(store).read().select("sk_id_curr", "instal_count")
    ) == [(7, 2)]
