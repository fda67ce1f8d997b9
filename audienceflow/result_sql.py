"""SQL (DuckDB dialect) stating what each job returns.

These are independent formulations used by the tests: quartiles by
row_number instead of a bucketed histogram, per-run ledgers by expanding raw
rows instead of pre-aggregating, the latest day by a self join instead of a
window. Each statement runs over views named after the input tables
(landing_events, ledger_backlog, known_consumers, known_brands, landing_runs).
"""

from __future__ import annotations

from audienceflow.sources.landing import FEED_COLUMNS, TYPED_FEED_SQL

# Shared building blocks ------------------------------------------------------

BASE_CTES = f"""
typed as ({TYPED_FEED_SQL}),
valid as (select * from typed where valid),
ledger as (
  select user_id, business_type, action_type, amount::decimal(18,2) as amount, event_date from ledger_backlog
  union all
  select user_id, business_type, action_type, amount, event_date from valid),
as_of as (select max(run_date) as d from landing_runs),
summary as (
  select user_id, business_type, action_type,
         count(*)::bigint as event_count,
         sum(amount)::decimal(28,2) as total_amount,
         max(event_date) as last_date, min(event_date) as first_date,
         datediff('day', min(event_date), max(event_date))::integer as span_days
  from ledger where event_date > (select d from as_of) - 180
  group by user_id, business_type, action_type),
insight as (
  select distinct user_id, event_date,
    case when source = 'APP' then '1' when source = 'H5' then '2' else '3' end as platform_code,
    gender,
    case when user_source = 'online' then '1' else '2' end as channel_code,
    province
  from valid),
facts as (
  select distinct user_id, business_type, action_type,
    case when user_source = 'online' then '1' else '2' end as channel_code,
    coalesce(brand_id, '0') as brand_id, amount, event_date
  from valid)
"""


def quartiles_of(values: str, by: str = "") -> str:
    """Median-of-halves quartiles of ``values(v [, by])`` by row_number."""
    part = f"partition by {by}" if by else ""
    sel_by = f"{by}, " if by else ""
    group = f"group by {by}" if by else ""
    return f"""
select {sel_by}
  (max(v) filter (where pos = (h - 1) // 2) + max(v) filter (where pos = h // 2)) / 2.0 as q1,
  (max(v) filter (where pos = (n - 1) // 2) + max(v) filter (where pos = n // 2)) / 2.0 as median,
  (max(v) filter (where pos = n - 1 - h // 2) + max(v) filter (where pos = n - 1 - (h - 1) // 2)) / 2.0 as q3
from (select {sel_by} v,
             row_number() over ({part} order by v) - 1 as pos,
             count(*) over ({part}) as n,
             greatest(count(*) over ({part}) // 2, 1) as h
      from {values} where v is not null) s
{group}
"""


FREQ_VALUES = "(select event_count as v from summary)"
MONEY_VALUES = "(select trunc(total_amount)::bigint as v from summary where total_amount is not null and total_amount <> 0)"

CUTS_CTE = f"""
fq as ({quartiles_of(FREQ_VALUES)}),
mq as ({quartiles_of(MONEY_VALUES)}),
anchor as (select max(event_date) as anchor_date from ledger)
"""

GRADES_SELECT = """
  case when mq.q1 is null then '3'
       when s.total_amount + 0.01 > mq.q3::decimal(30,2) then '1'
       when s.total_amount - 0.01 < mq.q1::decimal(30,2) then '3' else '2' end as monetary_grade,
  case when s.last_date > a.anchor_date - 7 then '1'
       when s.last_date < a.anchor_date - 30 then '3' else '2' end as recency_grade,
  case when s.event_count + 0.01 > fq.q3::decimal(30,2) then '1'
       when s.event_count - 0.01 < fq.q1::decimal(30,2) then '3' else '2' end as frequency_grade
"""


def _with(*ctes: str) -> str:
    return "with " + ",\n".join(c.strip().rstrip(",") for c in ctes) + "\n"


# Single-run queries ---------------------------------------------------------

FEED_TYPED = TYPED_FEED_SQL

INVALID_EVENTS = """
select batch_id, businesstype,
  case when businesstype is null or trim(businesstype) = '' then 'missing'
       when regexp_full_match(businesstype, ' *[+-]?[0-9]+ *') and try_cast(trim(businesstype) as integer) = 0 then 'zero'
       else 'malformed' end as reason,
  count(*)::bigint as rows
from landing_events
where not coalesce(regexp_full_match(businesstype, ' *[+-]?[0-9]+ *')
                   and try_cast(trim(businesstype) as integer) <> 0, false)
group by all
"""

LATE_ARRIVALS = _with(BASE_CTES) + """
select batch_id, datediff('day', event_date, strptime(batch_id::varchar, '%Y%m%d')::date)::integer as lag_days,
       count(*)::bigint as rows, count(distinct user_id)::bigint as users
from valid group by all
"""

DUPLICATE_EVENTS = f"""
with lines as (select batch_id, order_id, count(*) as c from landing_events
               group by batch_id, {", ".join(FEED_COLUMNS)})
select batch_id, sum(c)::bigint as landing_rows, count(*)::bigint as distinct_rows,
       (sum(c) - count(*))::bigint as repeated_rows,
       (coalesce(sum(c) filter (where order_id is not null), 0) - count(*) filter (where order_id is not null))::bigint as repeated_purchases
from lines group by batch_id
"""

DAILY_ACTIVE_USERS = f"""
with t as ({TYPED_FEED_SQL.replace("from landing_events", ", nullif(order_amount, '') as raw_amount from landing_events")})
select event_date, count(distinct user_id)::bigint as users, count(*)::bigint as events,
       count(raw_amount)::bigint as purchase_events
from t where valid group by event_date
"""

USER_ATTRIBUTE_CONFLICTS = """
with u as (select nullif(shoulv_userid, '') as user_id, nullif(city, '') as city, nullif(province, '') as province,
                  nullif(user_gender, '') as g, nullif(user_mobile, '') as m, nullif(user_createtime, '') as c
           from landing_events)
select user_id, count(distinct city)::bigint as cities, count(distinct province)::bigint as provinces,
       count(distinct g)::bigint as genders, count(distinct m)::bigint as phones, count(distinct c)::bigint as created_values
from u where user_id is not null group by user_id
having greatest(count(distinct city), count(distinct province), count(distinct g), count(distinct m), count(distinct c)) > 1
"""

BRAND_INCREMENT = _with(BASE_CTES) + """
select brand_id, brand_name from (
  select max(brand_id) as brand_id, brand_name from valid where brand_id is not null group by brand_name) x
where brand_id not in (select brand_id from known_brands where brand_id is not null)
"""

CONSUMER_INCREMENT = _with(BASE_CTES) + """
select user_id, max(created_date) as created_date, max(city) as city, max(phone) as phone,
       max(province) as province, max(source_type) as source_type, max(country) as country,
       max(birth_date) as birth_date, max(gender) as gender, null::varchar as channel
from typed
where user_id is not null and user_id not in (select user_id from known_consumers where user_id is not null)
group by user_id
"""

CONSUMER_VARIANTS = _with(BASE_CTES) + """
select distinct user_id, created_date, city, phone, province, source_type, country, birth_date, gender,
       null::varchar as channel
from typed
where user_id is not null and user_id not in (select user_id from known_consumers where user_id is not null)
"""

UNSEEN_USERS_NULL_AWARE = """
select distinct nullif(shoulv_userid, '') as user_id from landing_events
where nullif(shoulv_userid, '') not in (select user_id from known_consumers)
   or not exists (select 1 from known_consumers)
"""

BRAND_NAME_CONFLICTS = _with(BASE_CTES) + """
select 'name' as kind, brand_name as value, count(distinct brand_id)::bigint as variants, count(*)::bigint as rows
from valid where brand_id is not null group by brand_name having count(distinct brand_id) > 1
union all
select 'id', brand_id, (count(distinct brand_name) + max(case when brand_name is null then 1 else 0 end))::bigint,
       count(*)::bigint
from valid where brand_id is not null group by brand_id
having count(distinct brand_name) + max(case when brand_name is null then 1 else 0 end) > 1
"""

BRAND_ACTIVITY = _with(BASE_CTES) + """
select brand_id, count(*)::bigint as events, count(distinct user_id)::bigint as users,
       coalesce(sum(amount), 0)::decimal(28,2) as amount, min(event_date) as first_date,
       max(event_date) as last_date, count(distinct brand_name)::bigint as names
from valid where brand_id is not null group by brand_id
"""

ACTION_INCREMENT = _with(BASE_CTES) + "select * from facts"

ACTION_LEDGER = _with(BASE_CTES) + "select * from ledger"

ACTIVITY_SUMMARY = _with(BASE_CTES) + "select * from summary"

FREQUENCY_QUARTILES = _with(BASE_CTES) + quartiles_of(FREQ_VALUES)

MONETARY_QUARTILES = _with(BASE_CTES) + quartiles_of(MONEY_VALUES)

RECENCY_ANCHOR = _with(BASE_CTES) + "select max(event_date) as anchor_date from ledger"

RFM_SCORES = _with(BASE_CTES, CUTS_CTE) + f"""
select s.user_id, s.business_type, s.action_type, {GRADES_SELECT}
from summary s, fq, mq, anchor a
"""

SCORES_CTE = f"""
scores as (select s.user_id, s.business_type, s.action_type, s.total_amount, {GRADES_SELECT}
           from summary s, fq, mq, anchor a)
"""

PROFILE_INCREMENT = _with(BASE_CTES, CUTS_CTE, SCORES_CTE) + """
, j as (select f.*, s.monetary_grade, s.recency_grade, s.frequency_grade
        from facts f join scores s using (user_id, business_type, action_type)),
last_day as (select user_id, max(event_date) as event_date from j group by user_id)
select j.user_id, j.business_type, max(action_type) as action_type, max(channel_code) as channel_code,
       max(brand_id) as brand_id, sum(amount)::decimal(28,2) as amount, max(monetary_grade) as monetary_grade,
       max(recency_grade) as recency_grade, max(frequency_grade) as frequency_grade, j.event_date
from j join last_day l on j.user_id = l.user_id and j.event_date = l.event_date
group by j.user_id, j.business_type, j.event_date
"""

INSIGHT_INCREMENT = _with(BASE_CTES) + "select * from insight"

AUDIENCE_BREAKDOWN = _with(BASE_CTES) + """
select province, gender, platform_code, channel_code, count(distinct user_id)::bigint as users,
       count(distinct case when user_id is not null and event_date is not null
                           then user_id || '|' || event_date::varchar end)::bigint as active_days
from insight group by all
"""

GRADE_DISTRIBUTION = _with(BASE_CTES, CUTS_CTE, SCORES_CTE) + """
select business_type, monetary_grade, recency_grade, frequency_grade, count(*)::bigint as groups,
       count(distinct user_id)::bigint as users, sum(total_amount)::decimal(28,2) as total_amount
from scores group by all
"""

CHANNEL_MIX = _with(BASE_CTES) + """
select event_date, case when source = 'APP' then '1' when source = 'H5' then '2' else '3' end as platform_code,
       case when user_source = 'online' then '1' else '2' end as channel_code,
       count(*)::bigint as events, count(distinct user_id)::bigint as users
from valid group by all
"""

USER_ACTIVITY_SPAN = _with(BASE_CTES) + """
select user_id, count(*)::bigint as events, sum(amount)::decimal(28,2) as total_amount,
       min(event_date) as first_date, max(event_date) as last_date,
       datediff('day', min(event_date), max(event_date))::integer as span_days,
       count(distinct business_type)::bigint as business_types
from ledger where user_id is not null group by user_id
"""

DAILY_SPEND = _with(BASE_CTES) + """
select event_date, business_type, count(*)::bigint as events,
       count(*) filter (where amount <> 0)::bigint as purchases,
       sum(amount)::decimal(28,2) as amount,
       coalesce(sum(amount) filter (where amount < 0), 0)::decimal(28,2) as refunds,
       count(distinct user_id)::bigint as users
from ledger group by all
"""

RUN_HEALTH = """
with b as (
  select batch_id, count(*)::bigint as attempts, count(*) filter (where finished_at is null)::bigint as failed,
         count(*) filter (where status = 'succeeded')::bigint as succeeded,
         min(started_at) as first_started_at, max(finished_at) as last_finished_at,
         coalesce(sum(floor(epoch(finished_at - started_at) / 60)) filter (where finished_at is not null), 0)::bigint as minutes,
         min(started_at) filter (where status = 'succeeded') as first_ok
  from landing_runs group by batch_id)
select batch_id, attempts, failed, succeeded, first_started_at, last_finished_at, minutes,
       coalesce(exists (select 1 from landing_runs r where r.batch_id > b.batch_id and r.started_at < b.first_ok), false) as out_of_order,
       succeeded > 1 as replayed
from b
"""

LATE_FILES = """
with f as (select landing_file, max(batch_id) as batch_id, count(*)::bigint as rows, max(landed_at) as landed_at
           from landing_events group by landing_file),
r as (select batch_id, min(started_at) as first_run_started_at from landing_runs where status = 'succeeded' group by batch_id)
select f.landing_file, f.batch_id, f.rows, f.landed_at, r.first_run_started_at,
       (r.first_run_started_at is null or f.landed_at > r.first_run_started_at) as missed
from f left join r using (batch_id)
"""

# Run-by-run replay ----------------------------------------------------------

RUNS_CTES = """
runs_ok as (select run_id, batch_id, run_date as as_of,
                   row_number() over (order by started_at, run_id) as seq
            from landing_runs where status = 'succeeded'),
batch_runs as (select batch_id, min(seq) as first_seq, max(seq) as last_seq, arg_max(run_id, seq) as last_run_id
               from runs_ok group by batch_id),
seq_ledger as (
  select user_id, business_type, action_type, amount::decimal(18,2) as amount, event_date, 0 as seq from ledger_backlog
  union all
  select v.user_id, v.business_type, v.action_type, v.amount, v.event_date, b.first_seq
  from valid v join batch_runs b using (batch_id)),
run_ledger as (select r.run_id, r.as_of, l.* exclude (seq) from runs_ok r join seq_ledger l on l.seq <= r.seq),
summary_h as (
  select run_id, user_id, business_type, action_type, count(*)::bigint as event_count,
         sum(amount)::decimal(28,2) as total_amount, max(event_date) as last_date, min(event_date) as first_date,
         datediff('day', min(event_date), max(event_date))::integer as span_days
  from run_ledger where event_date > as_of - 180 group by all),
fq_h as (""" + quartiles_of("(select run_id, event_count as v from summary_h)", "run_id") + """),
mq_h as (""" + quartiles_of(
    "(select run_id, trunc(total_amount)::bigint as v from summary_h where total_amount is not null and total_amount <> 0)",
    "run_id",
) + """),
anchor_h as (select run_id, max(event_date) as anchor_date from run_ledger group by run_id),
scores_h as (
  select s.run_id, s.user_id, s.business_type, s.action_type,
  case when mq.q1 is null then '3'
       when s.total_amount + 0.01 > mq.q3::decimal(30,2) then '1'
       when s.total_amount - 0.01 < mq.q1::decimal(30,2) then '3' else '2' end as monetary_grade,
  case when s.last_date > a.anchor_date - 7 then '1'
       when s.last_date < a.anchor_date - 30 then '3' else '2' end as recency_grade,
  case when s.event_count + 0.01 > fq.q3::decimal(30,2) then '1'
       when s.event_count - 0.01 < fq.q1::decimal(30,2) then '3' else '2' end as frequency_grade
  from summary_h s join anchor_h a using (run_id) left join fq_h fq using (run_id) left join mq_h mq using (run_id))
"""

ACTIVITY_SUMMARY_HISTORY = _with(BASE_CTES, RUNS_CTES) + "select * from summary_h"

RFM_SCORE_HISTORY = _with(BASE_CTES, RUNS_CTES) + "select * from scores_h"

RFM_THRESHOLDS_HISTORY = _with(BASE_CTES, RUNS_CTES) + """
select r.run_id, r.as_of, r.as_of - 180 as horizon_start, fq.q1 as fq1, fq.median as fmedian, fq.q3 as fq3,
       mq.q1 as mq1, mq.median as mmedian, mq.q3 as mq3, a.anchor_date
from runs_ok r left join anchor_h a using (run_id) left join fq_h fq using (run_id) left join mq_h mq using (run_id)
"""

GRADE_PAIRS_CTE = """
cur as (select s.*, r.seq from scores_h s join runs_ok r using (run_id)),
pairs as (
  select coalesce(n.seq, p.seq + 1) as seq,
         coalesce(n.user_id, p.user_id) as user_id,
         coalesce(n.business_type, p.business_type) as business_type,
         coalesce(n.action_type, p.action_type) as action_type,
         p.monetary_grade as prev_monetary, p.recency_grade as prev_recency, p.frequency_grade as prev_frequency,
         n.monetary_grade as new_monetary, n.recency_grade as new_recency, n.frequency_grade as new_frequency
  from cur n full outer join cur p
    on n.seq = p.seq + 1
   and n.user_id is not distinct from p.user_id
   and n.business_type is not distinct from p.business_type
   and n.action_type is not distinct from p.action_type),
run_pairs as (select r.run_id, pairs.* exclude (seq) from pairs join runs_ok r using (seq) where seq > 1)
"""

GRADE_TRANSITIONS = _with(BASE_CTES, RUNS_CTES, GRADE_PAIRS_CTE) + """
select * from run_pairs
where prev_monetary is distinct from new_monetary
   or prev_recency is distinct from new_recency
   or prev_frequency is distinct from new_frequency
"""

SEGMENT_MIGRATION = _with(BASE_CTES, RUNS_CTES, GRADE_PAIRS_CTE) + """
select run_id,
       case when prev_monetary is not null then prev_monetary || '-' || prev_recency || '-' || prev_frequency end as prev_segment,
       case when new_monetary is not null then new_monetary || '-' || new_recency || '-' || new_frequency end as new_segment,
       count(*)::bigint as groups
from run_pairs group by all
"""

ACTION_HISTORY = _with(BASE_CTES, RUNS_CTES) + """
select distinct batch_id, user_id, business_type, action_type,
       case when user_source = 'online' then '1' else '2' end as channel_code,
       coalesce(brand_id, '0') as brand_id, amount, event_date
from valid where batch_id in (select batch_id from batch_runs)
"""

INSIGHT_HISTORY = _with(BASE_CTES, RUNS_CTES) + """
select distinct batch_id, user_id, event_date,
       case when source = 'APP' then '1' when source = 'H5' then '2' else '3' end as platform_code,
       gender, case when user_source = 'online' then '1' else '2' end as channel_code, province
from valid where batch_id in (select batch_id from batch_runs)
"""

BRAND_HISTORY = _with(BASE_CTES, RUNS_CTES) + """
, groups as (
  select v.batch_id, b.first_seq, max(v.brand_id) as brand_id, v.brand_name, max(v.event_date) as event_date
  from valid v join batch_runs b using (batch_id)
  where v.brand_id is not null group by v.batch_id, b.first_seq, v.brand_name),
fresh as (select * from groups where brand_id not in (select brand_id from known_brands))
select batch_id, brand_id, brand_name, event_date from fresh f
where first_seq = (select min(first_seq) from fresh g where g.brand_id = f.brand_id)
"""

CONSUMER_HISTORY = _with(BASE_CTES, RUNS_CTES) + """
, per_batch as (
  select t.batch_id, b.first_seq, t.user_id, max(created_date) as created_date, max(city) as city, max(phone) as phone,
         max(province) as province, max(source_type) as source_type, max(country) as country,
         max(birth_date) as birth_date, max(gender) as gender, null::varchar as channel, max(event_date) as event_date
  from typed t join batch_runs b using (batch_id)
  where t.user_id is not null and t.user_id not in (select user_id from known_consumers where user_id is not null)
  group by t.batch_id, b.first_seq, t.user_id)
select batch_id, user_id, created_date, city, phone, province, source_type, country, birth_date, gender, channel, event_date
from per_batch p where first_seq = (select min(first_seq) from per_batch q where q.user_id = p.user_id)
"""

BRAND_REGISTRY = BRAND_HISTORY.replace(
    "select batch_id, brand_id, brand_name, event_date from fresh f",
    "select brand_id from known_brands union all select brand_id from fresh f",
)

CONSUMER_REGISTRY = CONSUMER_HISTORY.replace(
    "select batch_id, user_id, created_date, city, phone, province, source_type, country, birth_date, gender, channel, event_date\nfrom per_batch p",
    "select user_id from known_consumers union all select user_id from per_batch p",
)

PROFILE_BY_RUN = """
, facts_b as (
  select distinct batch_id, user_id, business_type, action_type,
         case when user_source = 'online' then '1' else '2' end as channel_code,
         coalesce(brand_id, '0') as brand_id, amount, event_date
  from valid),
j as (select r.run_id, r.batch_id, f.user_id, f.business_type, f.action_type, f.channel_code, f.brand_id, f.amount,
             f.event_date, s.monetary_grade, s.recency_grade, s.frequency_grade
      from runs_ok r join facts_b f using (batch_id)
      join scores_h s on s.run_id = r.run_id and s.user_id = f.user_id and s.business_type = f.business_type
                     and s.action_type = f.action_type),
last_day as (select run_id, user_id, max(event_date) as event_date from j group by run_id, user_id),
profile_r as (
  select j.run_id, j.batch_id, j.user_id, j.business_type, max(action_type) as action_type,
         max(channel_code) as channel_code, max(brand_id) as brand_id, sum(amount)::decimal(28,2) as amount,
         max(monetary_grade) as monetary_grade, max(recency_grade) as recency_grade,
         max(frequency_grade) as frequency_grade, j.event_date
  from j join last_day l on j.run_id = l.run_id and j.user_id = l.user_id and j.event_date = l.event_date
  group by j.run_id, j.batch_id, j.user_id, j.business_type, j.event_date),
profile_h as (select p.* exclude (run_id) from profile_r p join batch_runs b on p.run_id = b.last_run_id)
"""

PROFILE_HISTORY = _with(BASE_CTES, RUNS_CTES) + PROFILE_BY_RUN + "select * from profile_h"

PROFILE_HISTORY_BY_RUN = _with(BASE_CTES, RUNS_CTES) + PROFILE_BY_RUN + "select * from profile_r"

CURRENT_PROFILE_CTE = """
, cur_day as (select user_id, max(event_date) as event_date from profile_h where user_id is not null group by user_id),
current_p as (
  select h.user_id, h.business_type, max(action_type) as action_type, max(channel_code) as channel_code,
         max(brand_id) as brand_id, sum(amount)::decimal(28,2) as amount, max(monetary_grade) as monetary_grade,
         max(recency_grade) as recency_grade, max(frequency_grade) as frequency_grade, h.event_date
  from profile_h h join cur_day c on h.user_id = c.user_id and h.event_date = c.event_date
  group by h.user_id, h.business_type, h.event_date)
"""

CURRENT_PROFILE = _with(BASE_CTES, RUNS_CTES) + PROFILE_BY_RUN + CURRENT_PROFILE_CTE + "select * from current_p"

CUSTOMER_OVERVIEW = (
    CONSUMER_HISTORY.replace(
        "select batch_id, user_id, created_date, city, phone, province, source_type, country, birth_date, gender, channel, event_date\nfrom per_batch p where first_seq = (select min(first_seq) from per_batch q where q.user_id = p.user_id)",
        ", consumer_h as (select * from per_batch p where first_seq = (select min(first_seq) from per_batch q where q.user_id = p.user_id))",
    )
    + PROFILE_BY_RUN
    + CURRENT_PROFILE_CTE
    + """
select c.*, h.gender, h.province, h.city, h.created_date, h.birth_date
from current_p c left join consumer_h h using (user_id)
"""
)

# Streaming queries: their final result equals a batch answer over the feed.

STREAMING_NEW_USERS = """
select nullif(shoulv_userid, '') as user_id, min(batch_id) as first_batch_id, min(landed_at) as first_landed_at
from landing_events
where nullif(shoulv_userid, '') is not null
  and nullif(shoulv_userid, '') not in (select user_id from known_consumers where user_id is not null)
group by 1
"""

STREAMING_NEW_BRANDS = """
select nullif(ent_id, '') as brand_id, min(landed_at) as first_landed_at,
       count(distinct nullif(ent_name, ''))::bigint as names
from landing_events
where coalesce(regexp_full_match(businesstype, ' *[+-]?[0-9]+ *')
               and try_cast(trim(businesstype) as integer) <> 0, false)
  and nullif(ent_id, '') is not null
  and nullif(ent_id, '') not in (select brand_id from known_brands)
group by 1
"""

# Warehouse runs, stated as the rows each table receives -------------------------

SINGLE_RUN_CTES = """
brand_inc as (
  select brand_id, brand_name from (
    select max(brand_id) as brand_id, brand_name from valid where brand_id is not null group by brand_name) x
  where brand_id not in (select brand_id from known_brands where brand_id is not null)),
consumer_inc as (
  select distinct user_id from typed
  where user_id is not null and user_id not in (select user_id from known_consumers where user_id is not null)),
profile_inc as (
  select j.user_id, j.business_type
  from (select f.*, s.monetary_grade from facts f join scores s using (user_id, business_type, action_type)) j
  join (select f.user_id, max(f.event_date) as event_date
        from facts f join scores s using (user_id, business_type, action_type) group by f.user_id) l
    on j.user_id = l.user_id and j.event_date = l.event_date
  group by j.user_id, j.business_type)
"""

BATCH_RUN = _with(BASE_CTES, CUTS_CTE, SCORES_CTE, SINGLE_RUN_CTES) + """
select * from (values
  ('event_archive', (select count(*) from valid)),
  ('brand_increment', (select count(*) from brand_inc)),
  ('brand_history', (select count(*) from brand_inc)),
  ('brand_registry', (select count(*) from known_brands) + (select count(*) from brand_inc)),
  ('consumer_increment', (select count(*) from consumer_inc)),
  ('consumer_history', (select count(*) from consumer_inc)),
  ('consumer_registry', (select count(*) from known_consumers) + (select count(*) from consumer_inc)),
  ('action_increment', (select count(*) from facts)),
  ('action_history', (select count(*) from facts)),
  ('action_ledger', (select count(*) from valid)),
  ('rfm_scores', (select count(*) from scores)),
  ('profile_increment', (select count(*) from profile_inc)),
  ('profile_history', (select count(*) from profile_inc)),
  ('insight_increment', (select count(*) from insight)),
  ('insight_history', (select count(*) from insight))
) t(table_name, row_count)
"""

REPLAY_CTES = """
brand_h as (
  select batch_id, brand_id from (
    select g.*, min(first_seq) over (partition by brand_id) as first_for_id
    from (select v.batch_id, b.first_seq, max(v.brand_id) as brand_id, v.brand_name
          from valid v join batch_runs b using (batch_id)
          where v.brand_id is not null group by v.batch_id, b.first_seq, v.brand_name) g
    where brand_id not in (select brand_id from known_brands)) x
  where first_seq = first_for_id),
consumer_h as (
  select batch_id, user_id from (
    select t.batch_id, b.first_seq, t.user_id,
           min(b.first_seq) over (partition by t.user_id) as first_for_user
    from typed t join batch_runs b using (batch_id)
    where t.user_id is not null
      and t.user_id not in (select user_id from known_consumers where user_id is not null)
    group by t.batch_id, b.first_seq, t.user_id) x
  where first_seq = first_for_user),
facts_per_batch as (
  select distinct batch_id, user_id, business_type, action_type,
         case when user_source = 'online' then '1' else '2' end as channel_code,
         coalesce(brand_id, '0') as brand_id, amount, event_date
  from valid where batch_id in (select batch_id from batch_runs)),
insight_per_batch as (
  select distinct batch_id, user_id, event_date,
         case when source = 'APP' then '1' when source = 'H5' then '2' else '3' end as platform_code,
         gender, case when user_source = 'online' then '1' else '2' end as channel_code, province
  from valid where batch_id in (select batch_id from batch_runs)),
last_batch as (select batch_id from runs_ok order by seq desc limit 1)
"""

BATCH_BACKFILL = _with(BASE_CTES, RUNS_CTES, REPLAY_CTES) + PROFILE_BY_RUN + """
, per_batch as (select batch_id, count(*) as landing_rows, count(*) filter (where valid) as valid_rows
                from typed group by batch_id),
valid_by_seq as (select b.first_seq, p.valid_rows from per_batch p join batch_runs b using (batch_id))
select r.run_id, r.batch_id,
  coalesce(p.landing_rows, 0)::bigint as landing_rows,
  coalesce(p.valid_rows, 0)::bigint as valid_rows,
  (select count(*) from brand_h h where h.batch_id = r.batch_id)::bigint as new_brands,
  (select count(*) from consumer_h h where h.batch_id = r.batch_id)::bigint as new_users,
  (select count(*) from facts_per_batch f where f.batch_id = r.batch_id)::bigint as facts,
  ((select count(*) from ledger_backlog)
    + coalesce((select sum(valid_rows) from valid_by_seq v where v.first_seq <= r.seq), 0))::bigint as ledger_rows,
  (select count(*) from scores_h s where s.run_id = r.run_id)::bigint as graded,
  (select count(*) from profile_r p2 where p2.run_id = r.run_id)::bigint as profiles,
  (select count(*) from insight_per_batch i where i.batch_id = r.batch_id)::bigint as insights
from runs_ok r left join per_batch p using (batch_id)
"""

BATCH_RESTART = _with(BASE_CTES, RUNS_CTES, REPLAY_CTES) + PROFILE_BY_RUN + """
select * from (values
  ('event_archive', (select count(*) from valid where batch_id in (select batch_id from batch_runs))),
  ('brand_increment', (select count(*) from brand_h where batch_id = (select batch_id from last_batch))),
  ('brand_history', (select count(*) from brand_h)),
  ('brand_registry', (select count(*) from known_brands) + (select count(*) from brand_h)),
  ('consumer_increment', (select count(*) from consumer_h where batch_id = (select batch_id from last_batch))),
  ('consumer_history', (select count(*) from consumer_h)),
  ('consumer_registry', (select count(*) from known_consumers) + (select count(*) from consumer_h)),
  ('action_increment', (select count(*) from facts_per_batch where batch_id = (select batch_id from last_batch))),
  ('action_history', (select count(*) from facts_per_batch)),
  ('action_ledger', (select count(*) from ledger_backlog)
                    + (select count(*) from valid where batch_id in (select batch_id from batch_runs))),
  ('rfm_scores', (select count(*) from scores_h s join batch_runs b on s.run_id = b.last_run_id)),
  ('profile_increment', (select count(*) from profile_h where batch_id = (select batch_id from last_batch))),
  ('profile_history', (select count(*) from profile_h)),
  ('insight_increment', (select count(*) from insight_per_batch where batch_id = (select batch_id from last_batch))),
  ('insight_history', (select count(*) from insight_per_batch))
) t(table_name, row_count)
"""

SEGMENT_TREND = _with(BASE_CTES, RUNS_CTES) + """
select s.run_id, r.as_of, s.monetary_grade || '-' || s.recency_grade || '-' || s.frequency_grade as segment,
       count(*)::bigint as groups, count(distinct s.user_id)::bigint as users
from scores_h s join runs_ok r using (run_id)
group by all
"""

CAMPAIGN_ATTRIBUTION = """
with rows as (
  select nullif(shoulv_userid, '') as user_id, nullif(order_id, '') as order_id, nullif(active_id, '') as campaign_id,
         case when regexp_full_match(time, ' *[+-]?[0-9]+ *') then try_cast(trim(time) as bigint) end as ms,
         try_cast(nullif(order_amount, '') as decimal(18,2)) as amount
  from landing_events
  where nullif(shoulv_userid, '') is not null
    and coalesce(regexp_full_match(businesstype, ' *[+-]?[0-9]+ *') and try_cast(trim(businesstype) as integer) <> 0, false)),
orders as (select user_id, order_id, min(ms) as ordered_ms, max(amount) as amount
           from rows where order_id is not null group by all),
contacts as (select user_id, ms, max(campaign_id) as campaign_id
             from rows where campaign_id is not null and ms is not null group by all)
select o.user_id, o.order_id, o.ordered_ms, o.amount, c.campaign_id, c.ms as contact_ms
from orders o asof left join contacts c on o.user_id = c.user_id and o.ordered_ms >= c.ms
"""

CUSTOMER_RETENTION = _with(BASE_CTES) + """
, active as (select distinct user_id, date_trunc('month', event_date)::date as active_month
             from ledger where user_id is not null and event_date is not null),
cohorts as (select user_id, min(active_month) as cohort_month from active group by user_id),
sizes as (select cohort_month, count(*) as cohort_users from cohorts group by cohort_month)
select cohort_month, active_month, cohort_users::bigint as cohort_users, count(*)::bigint as users,
       count(*) / cohort_users::double as share
from active join cohorts using (user_id) join sizes using (cohort_month)
group by cohort_month, active_month, cohort_users
"""

#: Exact counts; the job's own are approximate.
TRAILING_AUDIENCE_REACH = _with(BASE_CTES) + """
, days as (select distinct event_date as day from insight where event_date is not null)
select day as event_date, province, gender, platform_code, channel_code, count(distinct user_id)::bigint as users
from days join insight on event_date <= day and event_date > day - 30
group by all
"""

CONSUMER_VERSIONS = _with(BASE_CTES) + """,
per_batch as (
  select user_id, batch_id, max(created_date) as created_date, max(city) as city, max(phone) as phone,
    max(province) as province, max(source_type) as source_type, max(country) as country,
    max(birth_date) as birth_date, max(gender) as gender
  from typed where user_id is not null group by all),
filled as (
  select n.user_id, n.batch_id,
    arg_max(e.created_date, e.batch_id) as created_date, arg_max(e.city, e.batch_id) as city,
    arg_max(e.phone, e.batch_id) as phone, arg_max(e.province, e.batch_id) as province,
    arg_max(e.source_type, e.batch_id) as source_type, arg_max(e.country, e.batch_id) as country,
    arg_max(e.birth_date, e.batch_id) as birth_date, arg_max(e.gender, e.batch_id) as gender
  from per_batch n join per_batch e on e.user_id = n.user_id and e.batch_id <= n.batch_id group by all),
numbered as (select *, row_number() over (partition by user_id order by batch_id) as i from filled),
starts as (
  select n.* from numbered n left join numbered p on p.user_id = n.user_id and p.i = n.i - 1
  where p.user_id is null
    or (n.created_date, n.city, n.phone, n.province, n.source_type, n.country, n.birth_date, n.gender)
       is distinct from
       (p.created_date, p.city, p.phone, p.province, p.source_type, p.country, p.birth_date, p.gender))
select user_id, batch_id as from_batch,
  (select min(l.batch_id) from starts l where l.user_id = s.user_id and l.batch_id > s.batch_id) as to_batch,
  created_date, city, phone, province, source_type, country, birth_date, gender
from starts s
"""

BRAND_AFFINITY = _with(BASE_CTES) + """,
members as (select distinct user_id, brand_id from valid where user_id is not null and brand_id is not null),
reach as (select brand_id, count(*) as users from members group by brand_id)
select a.brand_id as brand_a, b.brand_id as brand_b, count(*)::bigint as users,
  max(ra.users)::bigint as users_a, max(rb.users)::bigint as users_b,
  count(*)::double * (select count(distinct user_id) from members) / (max(ra.users)::double * max(rb.users)) as lift
from members a join members b on a.user_id = b.user_id and a.brand_id < b.brand_id
join reach ra on ra.brand_id = a.brand_id join reach rb on rb.brand_id = b.brand_id
group by a.brand_id, b.brand_id
"""

ORDER_UNITS = "(select brand_id, trunc(amount)::bigint as v from valid where brand_id is not null and amount <> 0)"
BRAND_ORDER_QUARTILES = _with(BASE_CTES) + f"""
select brand_id, amounts, q1, median, q3
from ({quartiles_of(ORDER_UNITS, "brand_id")}) q
join (select brand_id, count(*)::bigint as amounts from {ORDER_UNITS} group by brand_id) n using (brand_id)
"""
