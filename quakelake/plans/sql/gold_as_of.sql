-- A version was current if, when it landed, it was the best of all rows landed by then.
with landed as (
  select id, landed_at, properties.updated as updated, properties.time as time, properties.mag as mag, properties.sig as sig,
         geometry.coordinates[1] as longitude, geometry.coordinates[2] as latitude
  from quake_features
), ranked as (
  select *, row_number() over (partition by id order by updated desc nulls last, landed_at, if(isnan(mag), null, mag) desc nulls last,
         sig desc nulls last, time desc nulls last, if(isnan(longitude), null, longitude) desc nulls last, if(isnan(latitude), null, latitude) desc nulls last) as place
  from landed
), versions as (
  select * from ranked
  qualify place = min(place) over (partition by id order by landed_at range between unbounded preceding and current row)
), events as (
  select id, landed_at as valid_from, lead(landed_at) over (partition by id order by landed_at) as valid_to, make_timestamptz(updated * 1000) as updated,
         make_timestamptz(coalesce(time, 0) * 1000) as time, coalesce(longitude, 0.0) as longitude, coalesce(latitude, 0.0) as latitude, mag, sig
  from versions
), points as (
  select distinct longitude, latitude from events where not isnan(longitude) and not isnan(latitude) and abs(longitude) <= 180 and abs(latitude) <= 90
), countries as (
  select points.longitude, points.latitude, min(row((latitude - lat) * (latitude - lat) + (longitude - lon) * (longitude - lon), place_id, cc)) as nearest
  from points cross join places group by all
)
select id, valid_from, valid_to, updated, time, longitude, latitude, mag, sig, nearest[3] as country_code,
       case when sig < 100 then 'Low' when sig < 500 then 'Moderate' else 'High' end as sig_class
from events left join countries using (longitude, latitude)
