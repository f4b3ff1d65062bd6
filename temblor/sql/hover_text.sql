-- Id and the three-line HTML label of every row.
SELECT id,
  '<span style="font-size: 20px;">' || coalesce(replace(replace(replace(title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '') || '</span>'
  || '<br>' || '<span style="font-size: 20px;">Time:</span>' || ' '
  || '<span style="font-size: 20px;">' || coalesce(strftime("time" AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '+00:00', '') || '</span>'
  || '<br>' || '<span style="font-size: 20px;">Geometry coordinates:</span>' || ' '
  || '<span style="font-size: 20px;">' || coalesce('[' || array_to_string(list_transform(geometry_coordinates, lambda x: CAST(x AS VARCHAR)), ', ') || ']', '') || '</span>' AS hover_text
FROM quake_events
