"""Readers over files written here: JSON transactions, ledger text and list folders."""

from coinlens.sources.known_wallets import combine_known_wallets, read_wallet_list_files
from coinlens.sources.ledger_text import parse_ledger, read_ledger_files
from coinlens.sources.transactions import scan_transactions

from rows import FOUR, frame


def test_json_transactions_read_with_the_declared_schema(spark, tmp_path):
    path = str(tmp_path / "tx-json")
    frame(spark, FOUR).write.json(path)
    back = scan_transactions(spark, path, fmt="json")
    cols = ["hash", "block_number", "block_timestamp", "is_coinbase", "inputs", "outputs"]
    assert sorted(tuple(r[c] for c in cols) for r in back.collect()) == sorted(
        tuple(r[c] for c in cols) for r in frame(spark, FOUR).collect()
    )


def test_ledger_text_folder(spark, tmp_path):
    folder = tmp_path / "ledger"
    folder.mkdir()
    (folder / "wallets2017_01.txt").write_text("input, 2017-01-03 12:00:00+00:00, ['a'], 4\n\nINPUT, 2017-01-04 00:00:00+00:00, ['a'], 1\n")
    (folder / "wallets2017_02.txt").write_text("output, 2017-02-03 12:00:00+00:00, ['b', 'a'], 6\n")
    lines = read_ledger_files(spark, str(folder))
    assert sorted((r["source_file"], r["line"]) for r in lines.collect())[0] == ("wallets2017_01.txt", "")
    assert lines.count() == 4
    assert parse_ledger(lines).count() == 3


def test_wallet_list_folder(spark, tmp_path):
    folder = tmp_path / "lists"
    folder.mkdir()
    # made-up list files in the downloaded layout
    (folder / "pool.txt").write_text("#export\ndate,address,received,sent,balance,txid\n2017-01-01,3Pool,1,,1,aa\r\n")
    (folder / "gambling.txt").write_text("#export\ndate,address,received,sent,balance,txid\n2017-01-01, 1Dice ,1,,1,bb\n")
    known = combine_known_wallets(read_wallet_list_files(spark, str(folder)))
    assert sorted(tuple(r) for r in known.collect()) == [("1Dice", "gambling"), ("3Pool", "pool")]
