"""Reference timestamps and deployment settings for the built-in queries."""

from datetime import UTC, datetime

from gaugeline.presets import Deployment

# The snapshot timestamp and the start of the alarm evaluation window.
AS_OF = datetime(2026, 1, 3, 14, 37, tzinfo=UTC)
ALARMS_START_TIME = datetime(2026, 1, 1, tzinfo=UTC)

PRODUCTION = Deployment.named("prod")
LOAD_JOB = PRODUCTION.load_job
PROCESSOR_LOG_GROUP = f"/aws/lambda/{PRODUCTION.processor}"

# The metrics that the fleet's device types report.
FLEET_METRICS = """
    co2_ppm temperature humidity_pct fine_dust vehicles speed_kmh queue_m draw_w light_lx flow_ls
    head_kpa level_dba burst_dba fill_pct tilt_deg supply_v battery_pct
""".split()
