"""Full refresh: rebuild the mart from the ERP, the history feed and the supplement."""

import logging

from voyagemart.jobs.erp import load_erp
from voyagemart.jobs.history import load_history, receive_history_files
from voyagemart.jobs.load import Load, StepListener, loading
from voyagemart.jobs.supplement import load_supplement_facts, load_supplement_members
from voyagemart.rules import DEFAULT_RULES, LoadRules
from voyagemart.runtime.files import HadoopFileSystem
from voyagemart.schema import Tables
from voyagemart.sources.inputs import (
    ERP_TABLES,
    FACT_STATEMENTS,
    FEED,
    MEMBER_STATEMENTS,
    SUPPLEMENT_TABLES,
)
from voyagemart.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)


class MissingInputs(FileNotFoundError):
    """Raised when required inputs, listed in ``names``, do not exist."""

    def __init__(self, names: list[str]):
        super().__init__(f"these inputs do not exist: {', '.join(names)}")
        self.names = names


def refresh_mart(
    mart: TableStore,
    inputs: Tables,
    rules: LoadRules = DEFAULT_RULES,
    history_folder: str | None = None,
    resume: str | None = None,
    on_step: StepListener | None = None,
    supplement_optional: bool = False,
) -> Snapshot:
    """Rebuild the mart from scratch. Readers see the previous version until the new one is published.

    History is read from the feed table in ``inputs``, or from the raw files in ``history_folder``.
    A failed refresh raises ``LoadFailed`` and is safe to retry. If the inputs are unchanged,
    pass its run id as ``resume`` to skip the sources it already loaded.

    All inputs are checked up front. If ``supplement_optional`` is set and both supplement tables are missing, the
    refresh skips the supplement and records this in the log and the load notes.
    """

    def load_history_source(load: Load) -> None:
        feed_df = (
            receive_history_files(load, history_folder)
            if history_folder
            else inputs[FEED.name]
        )
        load_history(load, feed_df, rules)

    def load_supplement_source(load: Load) -> None:
        load_supplement_members(load, inputs[MEMBER_STATEMENTS.name])
        load_supplement_facts(load, inputs[FACT_STATEMENTS.name])

    loaders = {
        "erp": lambda load: load_erp(load, inputs, rules),
        "history": load_history_source,
        "supplement": load_supplement_source,
    }
    with loading(
        mart, "full refresh", empty=True, resume=resume, on_step=on_step
    ) as load:
        missing_inputs = load.draft.notes["missing_inputs"] = _find_missing_inputs(
            load, inputs, history_folder
        )
        if supplement_optional and missing_inputs == sorted(
            table.name for table in SUPPLEMENT_TABLES
        ):
            log.warning(
                "the refresh goes without the supplement, for lack of %s",
                " and ".join(missing_inputs),
            )
            del loaders["supplement"]
        elif missing_inputs:
            raise MissingInputs(missing_inputs)
        if load.draft.notes.setdefault("rules", repr(rules)) != repr(rules):
            raise ValueError(
                f"the run to resume was started with {load.draft.notes['rules']}"
            )
        completed_sources = load.draft.notes.setdefault("sources", [])
        for source, load_source in loaders.items():
            if source not in completed_sources:
                load_source(load)
                completed_sources.append(source)
                load.draft.save_point()
    return mart.current()


def _find_missing_inputs(
    load: Load, inputs: Tables, history_folder: str | None
) -> list[str]:
    exists = {
        table.name: table.name in inputs for table in (*ERP_TABLES, *SUPPLEMENT_TABLES)
    }
    if history_folder:
        exists[history_folder] = HadoopFileSystem(load.spark, history_folder).exists(
            history_folder
        )
    else:
        exists[FEED.name] = FEED.name in inputs
    return sorted(name for name, found in exists.items() if not found)
