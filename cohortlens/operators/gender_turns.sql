-- Every possible turn of every name, and the best one if it beats both totals.
with births as (
  select name, year,
    sum(case when gender = 'M' then count else 0 end) as male,
    sum(case when gender = 'F' then count else 0 end) as female
  from name_counts
  where state is not null and year is not null and name is not null and count >= 0 and gender in ('M', 'F')
  group by name, year
),
totals as (select name, sum(male) as male, sum(female) as female from births group by name),
turns as (
  select t.name, t.year as turn_year, 'M' as from_gender, 'F' as to_gender,
    sum(case when b.year < t.year then b.male else b.female end) as fit
  from births t join births b on b.name = t.name group by t.name, t.year
  union all
  select t.name, t.year, 'F', 'M', sum(case when b.year < t.year then b.female else b.male end)
  from births t join births b on b.name = t.name group by t.name, t.year
),
ranked as (select *, row_number() over (partition by name order by fit desc, turn_year) as place from turns)
select r.name, cast(r.turn_year as integer) as turn_year, r.from_gender, r.to_gender,
  cast(r.fit - greatest(t.male, t.female) as bigint) as gain
from ranked r join totals t on t.name = r.name
where r.place = 1 and r.fit > greatest(t.male, t.female)
