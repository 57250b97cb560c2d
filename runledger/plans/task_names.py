"""Task names used by cluster workflows. Per-job tasks are suffixed with the job index, e.g. `watch_step_0`."""

UPLOAD_BOOTSTRAP_TASK = "upload_bootstrap"
CREATE_TASK = "create_cluster"
SUBMIT_TASK = "add_steps"
WATCH_TASK = "watch_step"
REMOVE_TASK = "remove_cluster"

OPENING_TASKS = (UPLOAD_BOOTSTRAP_TASK, "find_subnet", CREATE_TASK)
JOB_TASKS = ("upload_scripts", SUBMIT_TASK, WATCH_TASK)
CLOSING_TASKS = (REMOVE_TASK,)
