import random

from tessera.llm.fertility import judge_quality, repeated_lines, repeated_words, script_of

PROSE = ("The committee met in the old town hall to discuss the new bridge, which would connect both parts of the village "
         "and spare the farmers a long way around the lake during the winter months. Some neighbours were against it, ")


def test_repeated_windows_match_brute_force():
    rng = random.Random(9)
    for _ in range(400):
        words = [rng.choice("abc") for _ in range(rng.randrange(40))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert repeated_words(words) == len(covered)
    assert repeated_lines("a\nb\n\n \na\na\n") == 2


def test_scripts():
    assert [script_of(t) for t in ("word", "Wörter", "слово", "漢字", "12", "")] == [
        "Latin", "Latin", "Cyrillic", "Han", "Other", "Other"]


def test_verdicts(spark):
    prose = PROSE + PROSE[::-1][:0] + " ".join(f"and {w} said so" for w in ("Anna", "Bert", "Clara", "David", "Emma", "Fritz"))
    noise = " ".join(f"%{w}$#&*" for w in prose.split())
    rows = [(1, prose), (2, noise), (3, "same words again and again here now " * 30), (4, "too short"), (5, None), (6, ""),
            (1, prose), (None, "" * 400 + prose)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS kept")
    got = {r.doc_id: r for r in judge_quality(df, "doc_id").collect()}
    assert got[1].kept and not got[1].base_failed and got[1].script == "Latin" and got[1].n_words == len(prose.split())
    assert not got[2].kept and not got[2].base_failed and got[2].n_symbols >= 4 * got[2].n_words
    assert all(got[i].base_failed and not got[i].kept for i in (3, 4, 5, 6))
    assert got[None].fallback_share > 0.5 and not got[None].kept
    assert judge_quality(df.limit(0), "doc_id").count() == 0


def test_clean_texts_in_accented_languages_are_kept(spark):
    # Sentences about human rights in Yoruba, Vietnamese and Czech.
    texts = ["Gbogbo ènìyàn ni a bí ní òmìnira; iyì àti ẹ̀tọ́ kọ̀ọ̀kan sì dọ́gba. Wọ́n ní ẹ̀bùn ti làákàyè àti ti ẹ̀rí-ọkàn, ó sì "
             "yẹ kí wọn ó máa hùwà sí ara wọn gẹ́gẹ́ bí ọmọ ìyá.",
             "Tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm và quyền. Mọi con người đều được tạo hoá ban "
             "cho lý trí và lương tâm và cần phải đối xử với nhau trong tình bằng hữu.",
             "Všichni lidé rodí se svobodní a sobě rovní co do důstojnosti a práv. Jsou nadáni rozumem a svědomím a mají spolu "
             "jednat v duchu bratrství bez ohledu na původ nebo majetek."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.kept and r.n_tokens >= 50 for r in judge_quality(df, "doc_id").collect())


def test_a_million_spaces_and_line_breaks(spark):
    df = spark.createDataFrame([(1, PROSE + " " * 1_200_000 + PROSE[::-1]), (2, PROSE + "\n" * 1_200_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in judge_quality(df, "doc_id").collect()}
    assert got[1].n_words == 2 * got[2].n_words == 2 * len(PROSE.split()) and got[2].kept
