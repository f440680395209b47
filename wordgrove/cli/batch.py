"""Sub-commands for the batch jobs. Each writes its full result and shows the first rows."""

from __future__ import annotations

from argparse import Namespace
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from wordgrove.cli.options import (
    CLASS_NAMES,
    FORMAT,
    LABELLED,
    MODELS,
    OUTPUT,
    VOCABULARY,
    Options,
    command,
    option,
    read_input,
    read_labelled,
    read_models,
    vocabulary_settings,
)
from wordgrove.functions.scores import ClassNames
from wordgrove.operators.cleaning import RATED_TEST_ROWS_LAYOUT
from wordgrove.operators.sampling import split
from wordgrove.operators.training import ENGINES
from wordgrove.operators.uploads import split_records
from wordgrove.plans import (
    answer_table,
    corpus,
    csv_flow,
    evaluation,
    prediction,
    promotion,
    publishing,
    training,
)
from wordgrove.plans.experiments import Experiment
from wordgrove.queries.index import MODULES, discover_queries
from wordgrove.settings import (
    FOREST,
    KINDS,
    SEED,
    TEST_FRACTION,
    BoostingSettings,
    ForestSettings,
    ModelSettings,
)
from wordgrove.sources import mllib_models, model_store
from wordgrove.sources.releases import publish_tables
from wordgrove.sources.upload_folders import read_upload_records

_DEFAULT_MODEL_SETTINGS = (ForestSettings(), BoostingSettings())

_SEED = option("--seed", "the seed of all random choices", type=int, default=SEED)
_TEST_FRACTION = option(
    "--test-fraction", "the share of test rows", type=float, default=TEST_FRACTION
)
_KIND = option("--kind", "random forest or boosted trees", choices=KINDS, required=True)
_FEATURES = option("--features", "the saved feature model or vocabulary", required=True)
_ENGINE = option("--engine", "what grows the trees", choices=ENGINES, default="sparse")
_TEXT_COL = option("--text-col", "the text column", default="book_title")
_UPLOADS = [
    *option("input", "a folder of CSV files"),
    *option(
        "--table",
        "the input is a Parquet table of uploads instead",
        action="store_true",
    ),
]


def _model_options(nargs: int | str) -> Options:
    forest = ForestSettings()
    boosting = BoostingSettings()
    param_specs = [
        ("--num-trees", "trees in a forest", forest.num_trees),
        ("--impurity", "gini or entropy, for a forest", forest.impurity),
        ("--max-iter", "boosted trees", boosting.max_iter),
        (
            "--step-size",
            "weight of each boosted tree after the first",
            boosting.step_size,
        ),
        ("--max-depth", "splits on a tree's longest path", forest.max_depth),
    ]
    param_options = [
        option(name, help_text, type=type(default), nargs=nargs, default=[default])[0]
        for name, help_text, default in param_specs
    ]
    return [*_KIND, *param_options, *_SEED, *_ENGINE]


def _build_param_grid(options: Namespace) -> list[ModelSettings]:
    if options.kind == FOREST:
        combinations = product(options.num_trees, options.max_depth, options.impurity)
        return [ForestSettings(*params, options.seed) for params in combinations]
    combinations = product(options.max_iter, options.max_depth, options.step_size)
    return [BoostingSettings(*params, options.seed) for params in combinations]


def _load_upload_records(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.table:
        return split_records(spark.read.parquet(options.input))
    return read_upload_records(spark, options.input)


@command(
    LABELLED,
    OUTPUT,
    VOCABULARY,
    _TEST_FRACTION,
    _SEED,
    option(
        "--stop-words",
        "a Parquet table with a word column, if not Spark's English list",
    ),
    option(
        "--exclude-stop-words",
        "keep stop words out of the vocabulary",
        action="store_true",
    ),
    option(
        "--hold-out", "keep the test sample out of the vocabulary", action="store_true"
    ),
)
def prepare(spark: SparkSession, options: Namespace) -> None:
    """Clean labelled rows, export a test sample, and fit and save the feature model."""
    settings = corpus.CorpusSettings(
        vocabulary_settings(options),
        options.test_fraction,
        options.seed,
        options.hold_out,
        options.exclude_stop_words,
    )
    df, layout = read_labelled(spark, options)
    stop_words = spark.read.parquet(options.stop_words) if options.stop_words else None
    prepared = corpus.prepare_corpus(df, options.output, stop_words, layout, settings)
    prepared.schema.orderBy("position").show()
    prepared.vocabulary.orderBy("term_index").show()
    print(f"test sample: {prepared.folder}/test_sample")


@command(
    LABELLED,
    OUTPUT,
    _FEATURES,
    _model_options(nargs=1),
    _TEST_FRACTION,
    option(
        "--hold-out",
        "do not train on the sample of prepare --hold-out",
        action="store_true",
    ),
)
def train(spark: SparkSession, options: Namespace) -> None:
    """Train a classifier and save it with its vocabulary and decision rules."""
    (settings,) = _build_param_grid(options)
    df, layout = read_labelled(spark, options)
    if options.hold_out:
        df, _ = split(df, layout.split_key(df), options.test_fraction, options.seed)
    feature_model = model_store.load_features(spark, options.features)
    trees = training.train_classifier(
        df, feature_model, settings, options.output, layout, options.engine
    )
    trees.drop("rules").orderBy("tree_no").show()


@command(
    LABELLED,
    OUTPUT,
    _FEATURES,
    _ENGINE,
    option("--forms", "the training forms", required=True),
)
def train_requests(spark: SparkSession, options: Namespace) -> None:
    """Train each model type from its latest valid training request."""
    df, layout = read_labelled(spark, options)
    requests = spark.read.parquet(options.forms)
    feature_model = model_store.load_features(spark, options.features)
    models = training.run_train_requests(
        requests, df, feature_model, options.output, layout, options.engine
    )
    models.show()


@command(option("input", "a CSV file of ratings"), OUTPUT, VOCABULARY)
def train_test_csv(spark: SparkSession, options: Namespace) -> None:
    """Prepare a CSV file with schema inference, train both model types, and test on a sample."""
    settings = corpus.CorpusSettings(vocabulary_settings(options))
    report = csv_flow.train_test_from_csv(
        spark, options.input, options.output, _DEFAULT_MODEL_SETTINGS, settings=settings
    )
    report.show()


@command(
    LABELLED,
    option("models", "the location of the models in service"),
    option("--tests", "a Parquet table of test rows", required=True),
    VOCABULARY,
)
def promote(spark: SparkSession, options: Namespace) -> None:
    """Retrain both model types and promote each only if it outperforms the deployed model."""
    df, layout = read_labelled(spark, options)
    test_df = spark.read.parquet(options.tests)
    vocab_settings = vocabulary_settings(options)
    report = promotion.retrain_and_promote(
        df, test_df, options.models, _DEFAULT_MODEL_SETTINGS, vocab_settings, layout
    )
    report.show()


@command(LABELLED, OUTPUT, VOCABULARY, _TEST_FRACTION, _model_options(nargs="+"))
def tune(spark: SparkSession, options: Namespace) -> None:
    """Run a hyperparameter grid search against a holdout set and save the best model."""
    param_grid = _build_param_grid(options)
    experiment = Experiment(
        *read_labelled(spark, options),
        vocabulary_settings(options),
        options.test_fraction,
        options.seed,
        options.engine,
    )
    experiment.tune(param_grid, options.output).orderBy(
        "accuracy", ascending=False
    ).show()


@command(
    LABELLED,
    OUTPUT,
    MODELS,
    _KIND,
    CLASS_NAMES,
    option("--by", "columns whose groups are evaluated apart", nargs="+", default=[]),
)
def evaluate(spark: SparkSession, options: Namespace) -> None:
    """Report a saved model's metrics, confusion matrix and per-class rates on labelled rows."""
    default_layout = evaluation.get_test_layout(RATED_TEST_ROWS_LAYOUT, options.kind)
    df, layout = read_labelled(spark, options, default_layout)
    catalog = read_models(spark, options)
    class_names = ClassNames(*options.class_names)
    tables = evaluation.evaluate_model(
        df, catalog, options.kind, options.output, layout, options.by, class_names
    )
    for table in tables.values():
        table.show()


@command(_UPLOADS, OUTPUT, MODELS)
def evaluate_uploads(spark: SparkSession, options: Namespace) -> None:
    """Evaluate the saved models of both types on each uploaded CSV file."""
    records = _load_upload_records(spark, options)
    catalog = read_models(spark, options)
    evaluation.evaluate_uploads(records, catalog, options.output)["metrics"].show()


@command(
    option("input", "a folder of CSV files"),
    OUTPUT,
    MODELS,
    option("--file", "the name of the one file to evaluate, if not all"),
)
def evaluate_folder(spark: SparkSession, options: Namespace) -> None:
    """Evaluate both model types on each file in a folder; boosted trees require numeric ratings."""
    catalog = read_models(spark, options)
    tables = evaluation.evaluate_folder(
        options.input, catalog, options.output, options.file
    )
    tables["metrics"].show()


@command(_UPLOADS, OUTPUT)
def import_uploads(spark: SparkSession, options: Namespace) -> None:
    """Read CSV files with different headers into a single typed table."""
    corpus.import_uploads(_load_upload_records(spark, options), options.output)[
        "ratings"
    ].show()


@command(LABELLED, OUTPUT)
def audit(spark: SparkSession, options: Namespace) -> None:
    """Save the rows rejected during cleaning and count them by rejection reason."""
    df, layout = read_labelled(spark, options)
    corpus.audit_cleaning(df, options.output, layout).show()


@command(
    option("input", "the table"),
    OUTPUT,
    FORMAT,
    option("--index-col", "the leading index"),
)
def export_csv(spark: SparkSession, options: Namespace) -> None:
    """Export a table as round-trip-safe CSV with a header row."""
    corpus.export_csv(
        read_input(spark, options), options.output, options.index_col
    ).show()


@command(
    option("input", "the texts"), OUTPUT, FORMAT, MODELS, _KIND, CLASS_NAMES, _TEXT_COL
)
def predict(spark: SparkSession, options: Namespace) -> None:
    """Score every row of a table with a saved model."""
    df = read_input(spark, options)
    catalog = read_models(spark, options)
    class_names = ClassNames(*options.class_names)
    scored_df = prediction.predict_table(
        df, options.text_col, catalog, [options.kind], class_names
    )
    publish_tables(options.output, {"answers": scored_df})["answers"].show()


@command(
    option("titles", "the titles to classify", nargs="+"), MODELS, _KIND, CLASS_NAMES
)
def ask(spark: SparkSession, options: Namespace) -> None:
    """Classify titles given on the command line."""
    catalog = read_models(spark, options)
    class_names = ClassNames(*options.class_names)
    scored_df = prediction.predict_titles(
        options.titles, catalog, [options.kind], class_names
    )
    display_df = scored_df.orderBy("title_no").select(
        "book_title", "probability", "answer"
    )
    display_df.show(len(options.titles), truncate=False)


@command(option("input", "a Parquet table of requests"), OUTPUT, MODELS)
def merge_answers(spark: SparkSession, options: Namespace) -> None:
    """Score a batch of requests and upsert the latest prediction for each title."""
    requests = spark.read.parquet(options.input)
    catalog = read_models(spark, options)
    answer_table.upsert_requests(requests, catalog, options.output)
    answer_table.read_answers(spark, options.output).show()


@command(OUTPUT, MODELS)
def inspect(spark: SparkSession, options: Namespace) -> None:
    """Export the nodes, rules, JSON documents, tree index and term importance of saved models."""
    tables = publishing.publish_catalog(read_models(spark, options), options.output)
    tables["importance"].orderBy("importance", ascending=False).show()


@command(option("input", "a Parquet table of printed models"), OUTPUT)
def publish_dumps(spark: SparkSession, options: Namespace) -> None:
    """Convert model text dumps to one JSON document per tree, plus an index."""
    publishing.publish_documents(spark.read.parquet(options.input), options.output)[
        "index"
    ].show()


@command(
    option("input", "a classifier or a PipelineModel saved by MLlib"),
    OUTPUT,
    option("--features", "the feature model, if it was saved apart"),
    option(
        "--titles", "a Parquet table to answer with the model, saved under answers/"
    ),
    _TEXT_COL,
)
def import_mllib(spark: SparkSession, options: Namespace) -> None:
    """Import an MLlib random forest or gradient-boosted ensemble as a wordgrove model."""
    feature_model = (
        model_store.load_features(spark, options.features) if options.features else None
    )
    classifier = mllib_models.load_mllib_classifier(spark, options.input, feature_model)
    model_store.save_catalog(classifier.as_catalog(), options.output)
    if options.titles:
        titles = spark.read.parquet(options.titles)
        catalog = model_store.load_catalog(spark, options.output)
        scored_df = prediction.predict_table(
            titles, options.text_col, catalog, [classifier.kind]
        )
        publish_tables(f"{options.output}/answers", {"answers": scored_df})[
            "answers"
        ].show()


@command(option("output", "a path that does not exist yet"), MODELS, _KIND, _TEXT_COL)
def export_mllib(spark: SparkSession, options: Namespace) -> None:
    """Export the current model of the given type as a standard MLlib PipelineModel."""
    catalog = read_models(spark, options)
    mllib_models.to_mllib(catalog, options.kind, options.text_col).save(options.output)


@command(
    option(
        "name", "one of %(choices)s", choices=discover_queries(*MODULES), metavar="name"
    ),
    option("tables", "the folder of the service's tables"),
    OUTPUT,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query and save its result."""
    result = discover_queries(*MODULES)[options.name](spark, options.tables)
    publish_tables(options.output, {"result": result})["result"].show()


COMMANDS = (
    prepare,
    train,
    train_requests,
    train_test_csv,
    promote,
    tune,
    evaluate,
    evaluate_uploads,
    evaluate_folder,
    predict,
    ask,
    merge_answers,
    audit,
    import_uploads,
    export_csv,
    inspect,
    publish_dumps,
    import_mllib,
    export_mllib,
    query,
)
