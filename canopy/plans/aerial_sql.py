"""DuckDB SQL that states what the jobs on aerial photos return, by comparing all pairs."""

PHOTO_CONTRACTS_SQL = r"""
with tags as (
  select path, upper(trim(lat_ref, chr(160) || ' ')) ns, upper(trim(lon_ref, chr(160) || ' ')) ew,
         lat_num[1] / nullif(lat_den[1], 0) + lat_num[2] / nullif(lat_den[2], 0) / 60 + lat_num[3] / nullif(lat_den[3], 0) / 3600 lat,
         lon_num[1] / nullif(lon_den[1], 0) + lon_num[2] / nullif(lon_den[2], 0) / 60 + lon_num[3] / nullif(lon_den[3], 0) / 3600 lon
  from photo_tags where lower(path) like '%.jpg'),
photos as (
  select path, case ns when 'N' then lat when 'S' then -lat end latitude, case ew when 'E' then lon when 'W' then -lon end longitude,
         nullif(upper(trim(regexp_extract(path, '([^/]*)/[^/]*$', 1), chr(160) || ' ')), '') filed_code
  from tags where latitude between -90 and 90 and longitude between -180 and 180),
loads as (
  select upper(trim(contract_code, chr(160) || ' ')) code, latitude, longitude,
         row_number() over (partition by code order by loaded_at desc nulls last, latitude desc nulls last, longitude desc nulls last) nth
  from contract_loads where contract_code is not null),
places as (select * from loads where nth = 1 and code <> '' and latitude between -90 and 90 and longitude between -180 and 180),
pairs as (
  select path, code, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(c.latitude - p.latitude) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - p.longitude) / 2), 2)))) km
  from photos p, places c),
nearest as (select path, code, km from pairs qualify row_number() over (partition by path order by km, code) = 1)
select p.path, p.latitude, p.longitude, n.code nearest_code, n.km nearest_km, p.filed_code, f.km filed_km
from photos p left join nearest n using (path) left join pairs f on f.path = p.path and f.code = p.filed_code
"""
